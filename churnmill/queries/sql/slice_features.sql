-- One row per version and slice column, for the versions whose list names nothing but features.
SELECT DISTINCT model_id, feature
FROM (SELECT model_id, unnest(string_split(lower(demographic_vars), ',')) AS feature FROM model_versions)
LEFT JOIN feature_specs USING (feature)
QUALIFY bool_and(feature_no IS NOT NULL) OVER (PARTITION BY model_id)
