-- Metrics of the rows in `scored` (model_id, churn, probability, predictions), which the caller defines.
SELECT model_id, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
       ((tp + fn) * coalesce(tp / nullif(tp + fp, 0), 0) + (tn + fp) * coalesce(tn / nullif(tn + fn, 0), 0)) / n
           AS precision_score,
       (tp + tn) / n AS recall_score,
       ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / n AS f1_score,
       log_loss
FROM (
    SELECT model_id, count(*) AS n,
           count(*) FILTER (churn = 1 AND predictions = 1) AS tp, count(*) FILTER (churn = 0 AND predictions = 1) AS fp,
           count(*) FILTER (churn = 1 AND predictions = 0) AS fn, count(*) FILTER (churn = 0 AND predictions = 0) AS tn,
           avg(-ln(greatest(CASE churn WHEN 1 THEN probability ELSE 1 - probability END, 1e-15)))
               FILTER (NOT isnan(probability)) AS log_loss
    FROM scored GROUP BY model_id)
