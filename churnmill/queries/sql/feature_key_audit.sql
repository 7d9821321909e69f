SELECT customerid, sum(copies)::BIGINT AS n_rows, count(*) AS n_variants,
       CASE WHEN customerid IS NULL THEN 'null_key' WHEN n_variants = 1 THEN 'repeated' ELSE 'conflicting' END AS problem
FROM (SELECT *, count(*) AS copies FROM bronze_customers GROUP BY ALL)
GROUP BY customerid
HAVING customerid IS NULL OR n_rows > 1
