SELECT DISTINCT * FROM prediction_log WHERE churn IS NOT NULL AND NOT isnan(probability)
