SELECT *
FROM (SELECT * FROM bronze_customers WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT (isnan(seniorcitizen) OR isnan(tenure) OR isnan(monthlycharges) OR isnan(totalcharges))
