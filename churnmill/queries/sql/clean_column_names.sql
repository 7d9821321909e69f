SELECT *, count(*) OVER (PARTITION BY lower(clean_name)) > 1 AS collides
FROM (
    SELECT source_column, category, translate(source_column || '_' || category, '() ', '-') AS clean_name, count(*) AS n_rows
    FROM (${bronze_categories}) WHERE category IS NOT NULL GROUP BY ALL)
