SELECT prediction_id, model_id, p.customerid, predictions, update_id, (churnstring = 'Yes')::INT AS outcome,
       (predictions = outcome)::INT AS accurate
FROM prediction_log p JOIN customer_updates u
  ON u.customerid = p.customerid AND updated_at > scored_at AND updated_at <= scored_at + INTERVAL 720 HOUR
WHERE predictions IS NOT NULL AND churnstring IN ('Yes', 'No')
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY updated_at, update_id DESC) = 1
