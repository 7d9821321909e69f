WITH scores AS (SELECT *, churn = predictions AS is_right FROM (${staged_scores}))
SELECT s.seniorcitizen, s.gender_female, count(*) AS obs,
       count(*) FILTER (s.is_right AND p.is_right) AS both_right,
       count(*) FILTER (s.is_right AND NOT p.is_right) AS only_staging_right,
       count(*) FILTER (NOT s.is_right AND p.is_right) AS only_production_right,
       count(*) FILTER (NOT s.is_right AND NOT p.is_right) AS both_wrong,
       avg(abs(s.probability - p.probability)) AS mean_abs_gap,
       max(abs(s.probability - p.probability)) AS max_abs_gap
FROM scores s JOIN scores p USING (customerid)
WHERE s.stage = 'Staging' AND p.stage = 'Production'
GROUP BY ALL
