WITH eligible AS (SELECT * FROM trial_runs WHERE run_status = 'FINISHED' AND NOT isnan(val_f1_score))
SELECT 'churn' AS model_name,
       (SELECT coalesce(max(model_version), 0) + 1 FROM model_versions WHERE model_name = 'churn') AS model_version,
       run_id, experiment_id, val_f1_score, 'None' AS stage, 'Staging' AS requested_stage,
       'customer_features' AS db_table, 'seniorCitizen,gender_Female' AS demographic_vars
FROM eligible
WHERE experiment_id = (SELECT experiment_id FROM eligible ORDER BY started_at DESC, experiment_id DESC LIMIT 1)
ORDER BY val_f1_score DESC, run_id
LIMIT 1
