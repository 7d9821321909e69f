SELECT customerid, row_number() OVER (ORDER BY probability * monthlycharges DESC, customerid)::INT AS risk_rank,
       probability, monthlycharges, probability * monthlycharges AS expected_loss
FROM (${staged_scores})
WHERE stage = 'Staging' AND churn = 0
QUALIFY risk_rank <= 100
