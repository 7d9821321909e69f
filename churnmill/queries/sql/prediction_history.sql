-- Each successful prediction about a known customer, with the one just before it.
SELECT *, lag(predictions) OVER story AS previous_predictions, lag(prediction_id) OVER story AS previous_prediction_id
FROM (SELECT DISTINCT * FROM prediction_log WHERE customerid IS NOT NULL AND predictions IS NOT NULL)
WINDOW story AS (PARTITION BY customerid ORDER BY scored_at, prediction_id)
