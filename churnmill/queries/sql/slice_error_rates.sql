WITH rates AS (
    SELECT model_id, seniorcitizen, gender_female, grouping(gender_female) = 1 AS is_overall, count(*) AS obs,
           avg(predictions) AS flag_rate, avg(predictions) FILTER (churn = 1) AS tpr, avg(predictions) FILTER (churn = 0) AS fpr
    FROM (${judged_classes})
    GROUP BY GROUPING SETS ((model_id, seniorcitizen, gender_female), (model_id))
)
SELECT slice.* EXCLUDE (is_overall), slice.flag_rate / nullif(overall.flag_rate, 0) AS flag_rate_ratio,
       slice.tpr / nullif(overall.tpr, 0) AS tpr_ratio, slice.fpr / nullif(overall.fpr, 0) AS fpr_ratio
FROM rates slice JOIN rates overall USING (model_id)
WHERE overall.is_overall AND NOT slice.is_overall
