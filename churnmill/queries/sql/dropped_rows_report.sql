SELECT concat_ws(',',
                 CASE WHEN customerid IS NULL THEN 'customerid' END,
                 CASE WHEN coalesce(isnan(seniorcitizen), true) THEN 'seniorcitizen' END,
                 CASE WHEN coalesce(isnan(tenure), true) THEN 'tenure' END,
                 CASE WHEN coalesce(isnan(monthlycharges), true) THEN 'monthlycharges' END,
                 CASE WHEN coalesce(isnan(totalcharges), true) THEN 'totalcharges' END,
                 CASE WHEN churn IS NULL THEN 'churn' END) AS missing_columns,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM bronze_customers) AS row_share,
       count(churn) AS n_labelled, count(*) FILTER (churn = 1) AS churners, avg(churn) AS churn_rate
FROM (${label_encode})
GROUP BY missing_columns
