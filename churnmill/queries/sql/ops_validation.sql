WITH candidates AS (
    SELECT * FROM model_versions WHERE model_id IN (
        SELECT model_id FROM (${stream_validation_requests})
        WHERE event_name = 'TRANSITION_REQUEST_CREATED' AND coalesce(to_stage, 'Staging') = 'Staging'))
SELECT * FROM (${release_checks})
