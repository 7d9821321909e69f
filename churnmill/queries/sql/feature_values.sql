-- One row per customer and feature.
UNPIVOT (SELECT customerid AS id, COLUMNS(* EXCLUDE (customerid, churn))::DOUBLE FROM customer_features)
ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE value
