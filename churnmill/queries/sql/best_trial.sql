WITH ranked AS (SELECT * FROM trial_runs WHERE run_status = 'FINISHED' AND NOT isnan(val_f1_score))
SELECT experiment_id, n_trials, coalesce(n_ranked, 0) AS n_ranked, run_id, model_family, params, val_f1_score
FROM (SELECT experiment_id, count(*) AS n_trials FROM trial_runs GROUP BY experiment_id)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY experiment_id) AS n_ranked FROM ranked
           QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY val_f1_score DESC, run_id) = 1)
USING (experiment_id)
