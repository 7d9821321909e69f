SELECT * EXCLUDE (customerid, churn), churn FROM customer_features
