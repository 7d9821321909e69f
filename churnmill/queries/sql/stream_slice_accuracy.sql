SELECT scored_at::DATE AS scored_date, model_id, seniorcitizen, gender_female,
       count(*) FILTER (predictions = churn) AS acc, count(*) AS obs, acc / obs AS pct_acc,
       CASE WHEN pct_acc > 0.55 THEN 'pass' ELSE 'fail' END AS demo_test
FROM (SELECT DISTINCT * FROM prediction_log WHERE churn IS NOT NULL)
GROUP BY scored_date, model_id, seniorcitizen, gender_female
