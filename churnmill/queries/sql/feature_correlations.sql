WITH cells AS (SELECT * FROM (${feature_values}) UNION ALL SELECT customerid, 'churn', churn FROM customer_features)
SELECT a.feature AS column_a, b.feature AS column_b, if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS correlation
FROM cells a JOIN cells b USING (id)
WHERE a.feature < b.feature
GROUP BY ALL
