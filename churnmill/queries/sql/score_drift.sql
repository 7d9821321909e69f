WITH scored AS (
    SELECT DISTINCT prediction_id, model_id, date_trunc('month', scored_at) AS month, probability
    FROM prediction_log WHERE NOT isnan(probability)
), weighted AS (SELECT *, 1 / count(*) OVER (PARTITION BY model_id, month) AS weight FROM scored),
gaps AS (
    SELECT model_id, month, weight, sum(weight) OVER (PARTITION BY model_id, month ORDER BY probability) AS gap
    FROM (SELECT model_id, month, probability, weight FROM weighted
          UNION ALL SELECT model_id, month + INTERVAL 1 MONTH, probability, -weight FROM weighted)
)
SELECT model_id, strftime(month, '%Y-%m') AS year_month, obs, mean_probability, ks_distance
FROM (SELECT model_id, month, count(*) AS obs, avg(probability) AS mean_probability FROM scored GROUP BY ALL)
JOIN (SELECT model_id, month, CASE WHEN min(weight) < 0 THEN max(abs(gap)) END AS ks_distance FROM gaps GROUP BY ALL)
USING (model_id, month)
