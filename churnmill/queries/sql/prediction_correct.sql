SELECT customerid, churn, predictions, (churn = predictions)::INT AS accurate
FROM (${staged_scores}) WHERE stage = 'Staging'
