-- One row per update and feature, a missing number replaced by the feature table's mean.
SELECT id, feature, coalesce(value, mean) AS value
FROM (${update_values})
JOIN (SELECT feature, avg(value) AS mean FROM (${feature_values}) GROUP BY feature) USING (feature)
