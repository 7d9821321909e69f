-- One row per bronze row and category column.
SELECT churnstring, source_column, category
FROM bronze_customers UNPIVOT INCLUDE NULLS (category FOR source_column IN (${category_columns}))
