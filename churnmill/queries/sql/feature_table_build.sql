WITH indicators AS (SELECT source_column, category, lower(clean_name) AS name FROM (${clean_column_names})),
complete AS (
    SELECT DISTINCT * FROM (${label_encode})
    WHERE customerid IS NOT NULL AND NOT isnan(churn + seniorcitizen + tenure + monthlycharges + totalcharges)
), kept AS (SELECT * FROM complete QUALIFY count(*) OVER (PARTITION BY customerid) = 1)
SELECT customerid, seniorcitizen, tenure, monthlycharges, totalcharges, churn,
       coalesce(string_agg(name, '|' ORDER BY name), '') AS active,
       (SELECT count(DISTINCT name) FROM indicators)::INT AS n_indicators
FROM (FROM kept UNPIVOT INCLUDE NULLS (category FOR source_column IN (${category_columns})))
LEFT JOIN indicators USING (source_column, category)
GROUP BY customerid, seniorcitizen, tenure, monthlycharges, totalcharges, churn
