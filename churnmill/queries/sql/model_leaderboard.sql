WITH inputs AS (${feature_values}), models AS (${runnable_versions}),
     scored AS (SELECT * FROM (${model_scores}) JOIN customer_features ON customerid = id)
SELECT model_id, model_name, model_version, accuracy, f1_score, log_loss,
       row_number() OVER (ORDER BY f1_score DESC, model_id)::INT AS model_rank
FROM (${metrics_by_model}) JOIN models USING (model_id)
