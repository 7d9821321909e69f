WITH candidates AS (
    SELECT * FROM model_versions WHERE stage IN ('Staging', 'Production')
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name) AND stage = 'Staging'
), checks AS (SELECT * FROM (${release_checks}))
SELECT model_id, model_name, model_version, stage AS old_stage,
       CASE WHEN decision = 'approve' THEN 'Production'
            WHEN stage = 'Production' AND model_name IN (SELECT model_name FROM checks WHERE decision = 'approve')
            THEN 'Archived' ELSE stage END AS new_stage,
       worst_pct_acc, demo_test, decision
FROM model_versions LEFT JOIN checks USING (model_name, model_version)
