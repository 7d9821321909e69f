WITH inputs AS (${filled_update_values}), models AS (SELECT * FROM (${staged_versions}) WHERE stage = 'Staging')
SELECT update_id, customerid, updated_at, probability, predictions
FROM (${model_scores})
JOIN (SELECT DISTINCT update_id, customerid, updated_at FROM customer_updates) ON update_id = id
