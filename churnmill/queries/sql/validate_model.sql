WITH candidates AS (SELECT * FROM (${staged_versions}) WHERE stage = 'Staging')
SELECT * FROM (${release_checks})
