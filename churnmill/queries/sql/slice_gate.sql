WITH sliced_by AS (${slice_features}),
members AS (
    SELECT prediction_id, model_id, is_right, list(value ORDER BY feature) AS slice
    FROM (${logged_values}) JOIN sliced_by USING (model_id, feature) GROUP BY ALL
), slices AS (SELECT model_id, avg(is_right::INT) AS pct_acc FROM members GROUP BY model_id, slice),
tested AS (
    SELECT model_id, count(pct_acc) AS n_slices, count(*) FILTER (pct_acc <= 0.55) AS n_failed, min(pct_acc) AS worst_pct_acc
    FROM (SELECT DISTINCT model_id FROM sliced_by) LEFT JOIN slices USING (model_id) GROUP BY model_id
)
SELECT *, CASE WHEN n_slices IS NULL THEN 'none' WHEN n_slices > 0 AND n_failed = 0 THEN 'pass' ELSE 'fail' END AS demo_test
FROM (SELECT DISTINCT model_id FROM prediction_log) LEFT JOIN tested USING (model_id)
