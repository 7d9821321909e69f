SELECT model_id, least(floor(10 * probability), 9)::INT AS bin_no, count(*) AS obs, count(*) FILTER (churn = 1) AS churners,
       avg(probability) AS mean_probability, avg(churn) AS observed_rate, avg((probability - churn) ** 2) AS brier_score
FROM (${judged_probabilities})
GROUP BY ALL
