WITH places AS (
    SELECT column_name AS source_column, row_number() OVER () AS place FROM (DESCRIBE bronze_customers)
), vocabulary AS (
    SELECT source_column, category, (row_number() OVER (ORDER BY place, category) - 1)::INT AS entry_no
    FROM (SELECT DISTINCT source_column, category FROM (${bronze_categories}) WHERE category IS NOT NULL)
    JOIN places USING (source_column)
)
SELECT update_id, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(entry_no ORDER BY entry_no) FILTER (entry_no IS NOT NULL), []) AS ones,
       (count(*) - count(category))::INT AS n_null, (count(category) - count(entry_no))::INT AS n_unseen
FROM (SELECT DISTINCT update_id, source_column, category
      FROM customer_updates UNPIVOT INCLUDE NULLS (category FOR source_column IN (${category_columns})))
LEFT JOIN vocabulary USING (source_column, category)
GROUP BY update_id
