SELECT customerid, churn,
       coalesce((COLUMNS(* EXCLUDE (customerid, churn)) - avg(COLUMNS(* EXCLUDE (customerid, churn))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (customerid, churn))) OVER (), 0), 0)
FROM customer_features
