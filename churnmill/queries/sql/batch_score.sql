WITH inputs AS (${filled_update_values}), models AS (SELECT * FROM (${staged_versions}) WHERE stage = 'Production')
SELECT update_id, customerid, n_filled, probability, predictions
FROM (${model_scores})
JOIN (SELECT id, (count(*) - count(value))::INT AS n_filled FROM (${update_values}) GROUP BY id) USING (id)
JOIN (SELECT DISTINCT update_id, customerid FROM customer_updates) ON update_id = id
