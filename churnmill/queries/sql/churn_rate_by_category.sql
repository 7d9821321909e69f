SELECT source_column, category, count(*) AS n_rows, count(*) FILTER (churnstring = 'Yes') AS churners,
       churners / n_rows AS churn_rate, churn_rate / (SELECT nullif(avg(churn), 0) FROM (${label_encode})) AS lift
FROM (${bronze_categories})
WHERE churnstring IN ('Yes', 'No')
GROUP BY source_column, category
