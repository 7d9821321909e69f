-- The current Staging and Production versions of the churn model.
SELECT * FROM model_versions
WHERE model_name = 'churn' AND stage IN ('Staging', 'Production')
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY model_version DESC) = 1
