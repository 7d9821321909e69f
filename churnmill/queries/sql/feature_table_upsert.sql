WITH newest AS (SELECT * EXCLUDE (updated_at) FROM (${stream_feature_upsert}))
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM customer_features ANTI JOIN newest USING (customerid)
