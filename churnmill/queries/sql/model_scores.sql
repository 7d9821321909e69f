-- Every id of `inputs` (id, feature, value) scored by every version in `models`; the caller defines both.
WITH RECURSIVE walk AS (
    SELECT id, node.*
    FROM (SELECT DISTINCT id FROM inputs), model_nodes node
    WHERE node_no = 0 AND model_id IN (SELECT model_id FROM models)
    UNION ALL
    SELECT step.id, child.*
    FROM (SELECT id, model_id, tree_no, CASE WHEN value <= threshold THEN left_node ELSE right_node END AS node_no
          FROM walk JOIN inputs USING (id, feature) WHERE left_node <> -1) step
    JOIN model_nodes child USING (model_id, tree_no, node_no)
), terms AS (
    SELECT id, model_id, leaf_value AS term FROM walk WHERE left_node = -1
    UNION ALL
    SELECT id, model_id, weight * value FROM inputs JOIN model_weights USING (feature)
)
SELECT id, model_id, intercept + sum(term) AS margin,
       1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS predictions
FROM terms JOIN models USING (model_id)
GROUP BY id, model_id, intercept
