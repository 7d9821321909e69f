SELECT prediction_id, customerid, scored_at, previous_prediction_id
FROM (${prediction_history})
WHERE predictions = 1 AND previous_predictions = 0
