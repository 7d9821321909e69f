WITH flags AS (
    SELECT * FROM (${logged_values}) WHERE value = 1 AND feature NOT IN ('tenure', 'monthlycharges', 'totalcharges')
), slices AS (
    SELECT a.model_id, a.feature AS feature_a, b.feature AS feature_b,
           count(*) FILTER (a.is_right) AS acc, count(*) AS obs, acc / obs AS pct_acc
    FROM flags a JOIN flags b USING (prediction_id)
    WHERE a.feature < b.feature
    GROUP BY a.model_id, a.feature, b.feature
    HAVING obs >= 30
)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY pct_acc, obs DESC, feature_a, feature_b)::INT AS slice_rank,
       feature_a, feature_b, acc, obs, pct_acc
FROM slices
QUALIFY slice_rank <= 20
