SELECT DISTINCT * FROM prediction_log WHERE churn IS NOT NULL AND predictions IS NOT NULL
