WITH inputs AS (${feature_values}),
     models AS (SELECT * FROM model_versions WHERE model_name = 'churn' AND model_version = 1)
SELECT id AS customerid, predictions FROM (${model_scores})
