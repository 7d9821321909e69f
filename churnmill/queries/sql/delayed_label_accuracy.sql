SELECT p.model_id, strftime(scored_at, '%Y-%m') AS year_month, count(*) AS n_predictions, count(outcome) AS obs,
       count(*) FILTER (outcome = 1) AS churners, count(*) FILTER (accurate = 1) AS acc, avg(accurate) AS pct_acc
FROM (SELECT DISTINCT prediction_id, model_id, scored_at FROM prediction_log WHERE predictions IS NOT NULL) p
LEFT JOIN (${stream_outcome_join}) USING (prediction_id)
GROUP BY ALL
