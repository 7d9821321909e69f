SELECT (CASE stage WHEN 'Production' THEN 1 ELSE 2 END)::BIGINT AS batch_id, customerid, model_id, predictions
FROM (${staged_scores})
