SELECT model_id, strftime(scored_at, '%Y-%m') AS year_month, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, count(*) FILTER (copies > 1) AS repeated_ids
FROM (SELECT prediction_id, model_id, scored_at, count(*) AS copies FROM prediction_log GROUP BY ALL)
GROUP BY ALL
