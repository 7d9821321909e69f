-- The feature table, once with the Staging and once with the Production model's scores.
WITH inputs AS (${feature_values}), models AS (${staged_versions})
SELECT customer_features.*, stage, model_id, probability, predictions
FROM (${model_scores}) JOIN models USING (model_id) JOIN customer_features ON customerid = id
