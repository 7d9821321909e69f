WITH ranked AS (
    SELECT model_id, churn, avg(churn) OVER model AS overall_rate, sum(churn) OVER model AS all_churners,
           1 + 10 * (row_number() OVER (model ORDER BY probability DESC, prediction_id) - 1) // count(*) OVER model AS tenth
    FROM (${judged_probabilities})
    WINDOW model AS (PARTITION BY model_id)
)
SELECT model_id, tenth::INT AS decile, count(*) AS obs, sum(churn)::BIGINT AS churners,
       avg(churn) / nullif(overall_rate, 0) AS lift,
       sum(sum(churn)) OVER (PARTITION BY model_id ORDER BY tenth) / nullif(all_churners, 0) AS captured_share
FROM ranked
GROUP BY model_id, tenth, overall_rate, all_churners
