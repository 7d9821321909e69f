WITH points AS (
    SELECT DISTINCT model_id, probability AS threshold,
           sum(churn) OVER flagged::BIGINT AS tp, sum(1 - churn) OVER flagged::BIGINT AS fp,
           sum(churn) OVER model AS p, sum(1 - churn) OVER model AS n
    FROM (${judged_probabilities})
    WINDOW model AS (PARTITION BY model_id), flagged AS (PARTITION BY model_id ORDER BY probability DESC)
)
SELECT model_id, threshold, tp, fp, tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr,
       tp / (tp + fp) AS precision_score, 2 * tp / (tp + fp + p) AS f1_score,
       row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, threshold DESC) = 1 AS is_best
FROM points
