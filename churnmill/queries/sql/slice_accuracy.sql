SELECT seniorcitizen, gender_female, count(*) FILTER (churn = predictions) AS acc, count(*) AS obs, acc / obs AS pct_acc
FROM (${staged_scores}) WHERE stage = 'Staging'
GROUP BY seniorcitizen, gender_female
