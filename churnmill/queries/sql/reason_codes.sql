WITH centred AS (SELECT id, feature, value - avg(value) OVER (PARTITION BY feature) AS distance FROM (${feature_values})),
contributions AS (
    SELECT customerid, source_column, sum(weight * distance) AS contribution
    FROM (${staged_scores}) JOIN centred ON id = customerid
    JOIN model_weights USING (model_id, feature) JOIN feature_specs USING (feature)
    WHERE stage = 'Production' AND predictions = 1
    GROUP BY ALL
)
SELECT customerid, row_number() OVER (PARTITION BY customerid ORDER BY contribution DESC, source_column)::INT AS reason_rank,
       source_column, contribution
FROM contributions
WHERE contribution > 1e-9
QUALIFY reason_rank <= 3
