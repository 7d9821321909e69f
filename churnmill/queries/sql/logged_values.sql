-- One row per labelled prediction and feature.
SELECT prediction_id, model_id, is_right, feature, value
FROM (SELECT DISTINCT prediction_id, model_id, churn IS NOT DISTINCT FROM predictions AS is_right,
             COLUMNS(* EXCLUDE (prediction_id, model_id, scored_at, logged_at, customerid, churn, probability, predictions))::DOUBLE
      FROM prediction_log WHERE churn IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (prediction_id, model_id, is_right))))
