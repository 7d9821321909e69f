SELECT customerid, prediction_id, model_id, scored_at, predictions, previous_predictions,
       count(*) OVER (PARTITION BY customerid) AS n_predictions
FROM (${prediction_history})
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY scored_at DESC, prediction_id DESC) = 1
