-- One row per update and feature; the value is null for a missing number.
WITH updates AS (SELECT DISTINCT * FROM customer_updates)
SELECT update_id AS id, feature, (text IS NOT DISTINCT FROM category)::DOUBLE AS value
FROM (FROM updates UNPIVOT INCLUDE NULLS (text FOR source_column IN (${category_columns})))
JOIN feature_specs USING (source_column)
UNION ALL
SELECT update_id, feature, if(isnan(number), NULL, number)
FROM (FROM updates UNPIVOT INCLUDE NULLS (number FOR source_column IN (seniorcitizen, tenure, monthlycharges, totalcharges)))
JOIN feature_specs USING (source_column)
