WITH runs AS (
    SELECT *, CASE WHEN run_status = 'FINISHED' THEN if(isnan(val_f1_score), NULL, val_f1_score) END AS score,
           try_cast((CASE WHEN json_valid(params) THEN params END -> 'max_depth')::VARCHAR AS DOUBLE) AS depth
    FROM trial_runs
)
SELECT model_family, CASE WHEN depth = floor(depth) THEN depth::INT END AS max_depth,
       count(*) AS n_trials, count(score) AS n_ranked, count(*) FILTER (score = best) AS n_wins,
       avg(score) AS mean_f1, sum(if(isnan(duration_s), NULL, duration_s)) AS total_duration_s
FROM (SELECT *, max(score) OVER (PARTITION BY experiment_id) AS best FROM runs)
GROUP BY ALL
