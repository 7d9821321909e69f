WITH scored AS (${judged_classes})
SELECT * FROM (${metrics_by_model})
