WITH ranked AS (
    SELECT model_id, churn,
           rank() OVER (PARTITION BY model_id ORDER BY probability)
           + (count(*) OVER (PARTITION BY model_id, probability) - 1) / 2 AS mid_rank,
           avg(churn) OVER (PARTITION BY model_id ORDER BY probability DESC) AS precision_here
    FROM (${judged_probabilities})
)
SELECT model_id, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
       (sum(churn * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
       avg(precision_here) FILTER (churn = 1) AS average_precision
FROM ranked
GROUP BY model_id
