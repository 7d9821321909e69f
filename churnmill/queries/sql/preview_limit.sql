SELECT * FROM customer_features ORDER BY customerid LIMIT 5
