WITH kept AS (
    SELECT *, strftime(scored_at, '%Y-%m') AS year_month, coalesce(if(isnan(monthlycharges), NULL, monthlycharges), 0) AS charge
    FROM prediction_log WHERE customerid IS NOT NULL AND predictions IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, year_month ORDER BY scored_at DESC, prediction_id DESC) = 1
), categories AS (
    SELECT prediction_id, source_column, min(category) AS category
    FROM (UNPIVOT kept ON COLUMNS('^(?:contract|internetservice)_') INTO NAME feature VALUE value)
    JOIN feature_specs USING (feature)
    WHERE value = 1 GROUP BY prediction_id, source_column HAVING count(*) = 1
)
SELECT year_month, coalesce(c.category, 'unknown') AS contract, coalesce(i.category, 'unknown') AS internetservice,
       count(*) AS customers, count(*) FILTER (predictions = 1) AS predicted_churners, avg(predictions) AS predicted_rate,
       sum(charge) AS monthly_revenue, sum(predictions * charge) AS revenue_at_risk
FROM kept
LEFT JOIN categories c ON c.prediction_id = kept.prediction_id AND c.source_column = 'contract'
LEFT JOIN categories i ON i.prediction_id = kept.prediction_id AND i.source_column = 'internetservice'
GROUP BY ALL
