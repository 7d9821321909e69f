SELECT * EXCLUDE (churnstring), CASE churnstring WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn FROM bronze_customers
