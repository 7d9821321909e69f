SELECT source_column, category, count(DISTINCT update_id) AS n_updates, count(DISTINCT customerid) AS n_customers,
       min(updated_at) AS first_seen, max(updated_at) AS last_seen
FROM (FROM customer_updates UNPIVOT (category FOR source_column IN (${category_columns})))
ANTI JOIN feature_specs USING (source_column, category)
GROUP BY ALL
