-- The versions that have parameters and read nothing but features.
SELECT * FROM model_versions WHERE model_id IN (
    SELECT model_id
    FROM (SELECT model_id, feature FROM model_weights
          UNION ALL SELECT model_id, CASE WHEN left_node <> -1 THEN feature END FROM model_nodes)
    GROUP BY model_id
    HAVING bool_and(feature IS NULL OR feature IN (SELECT feature FROM feature_specs)))
