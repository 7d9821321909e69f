-- The release checks of the versions in `candidates`, which the caller defines.
WITH inputs AS (${feature_values}),
models AS (SELECT * FROM (${runnable_versions}) SEMI JOIN candidates USING (model_id)),
members AS (
    SELECT model_id, id, list(value ORDER BY feature) AS slice
    FROM (${slice_features}) JOIN inputs USING (feature) GROUP BY ALL
), slices AS (
    SELECT model_id, avg((churn = predictions)::INT) AS pct_acc
    FROM (${model_scores}) JOIN members USING (model_id, id) JOIN customer_features ON customerid = id
    GROUP BY model_id, slice
)
SELECT model_name, model_version,
       (model_id IN (SELECT model_id FROM models))::INT AS predicts,
       coalesce(len(signature) > 0, false)::INT AS has_signature,
       coalesce(length(description) > 20, false)::INT AS has_description,
       coalesce(len(artifacts) > 0, false)::INT AS has_artifacts,
       worst_pct_acc,
       CASE WHEN worst_pct_acc IS NULL THEN 'none' WHEN worst_pct_acc > 0.55 THEN 'pass' ELSE 'fail' END AS demo_test,
       CASE WHEN model_id IN (SELECT model_id FROM models) AND has_signature * has_description * has_artifacts = 1
                 AND demo_test <> 'fail' THEN 'approve' ELSE 'reject' END AS decision
FROM candidates
LEFT JOIN (SELECT model_id, min(pct_acc) AS worst_pct_acc FROM slices GROUP BY model_id) USING (model_id)
