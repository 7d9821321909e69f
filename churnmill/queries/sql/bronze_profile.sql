WITH texts AS (
    SELECT column_name, value
    FROM bronze_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (customerid, churnstring, ${category_columns}))
), numbers AS (
    SELECT column_name, if(isnan(raw), NULL, raw) AS value
    FROM bronze_customers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (seniorcitizen, tenure, monthlycharges, totalcharges))
), commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count FROM texts WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
       top_value, top_count
FROM texts LEFT JOIN commonest USING (column_name) GROUP BY ALL
UNION ALL BY NAME
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM numbers GROUP BY ALL
