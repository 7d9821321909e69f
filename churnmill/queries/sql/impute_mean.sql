WITH means AS (
    SELECT name, avg(value) AS mean
    FROM bronze_customers UNPIVOT (value FOR name IN (seniorcitizen, tenure, monthlycharges, totalcharges))
    WHERE NOT isnan(value) GROUP BY name
), cells AS (
    SELECT DISTINCT update_id, name, if(isnan(raw), NULL, raw) AS value
    FROM customer_updates UNPIVOT INCLUDE NULLS (raw FOR name IN (seniorcitizen, tenure, monthlycharges, totalcharges))
)
SELECT update_id,
       max(coalesce(value, mean)) FILTER (name = 'seniorcitizen') AS seniorcitizen,
       max(coalesce(value, mean)) FILTER (name = 'tenure') AS tenure,
       max(coalesce(value, mean)) FILTER (name = 'monthlycharges') AS monthlycharges,
       max(coalesce(value, mean)) FILTER (name = 'totalcharges') AS totalcharges,
       (count(mean) FILTER (value IS NULL))::INT AS n_filled
FROM cells LEFT JOIN means USING (name)
GROUP BY update_id
