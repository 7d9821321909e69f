WITH text_modes AS (
    SELECT name, first(value ORDER BY n DESC, value) AS mode
    FROM (SELECT name, value, count(*) AS n
          FROM bronze_customers UNPIVOT (value FOR name IN (${category_columns})) GROUP BY ALL)
    GROUP BY name
), number_modes AS (
    SELECT name, first(value ORDER BY n DESC, value) AS mode
    FROM (SELECT name, value, count(*) AS n
          FROM bronze_customers UNPIVOT (value FOR name IN (seniorcitizen, tenure, monthlycharges, totalcharges))
          WHERE NOT isnan(value) GROUP BY ALL)
    GROUP BY name
)
SELECT * REPLACE (
    coalesce(gender, (SELECT mode FROM text_modes WHERE name = 'gender')) AS gender,
    coalesce(if(isnan(seniorcitizen), NULL, seniorcitizen), (SELECT mode FROM number_modes WHERE name = 'seniorcitizen')) AS seniorcitizen,
    coalesce(partner, (SELECT mode FROM text_modes WHERE name = 'partner')) AS partner,
    coalesce(dependents, (SELECT mode FROM text_modes WHERE name = 'dependents')) AS dependents,
    coalesce(if(isnan(tenure), NULL, tenure), (SELECT mode FROM number_modes WHERE name = 'tenure')) AS tenure,
    coalesce(phoneservice, (SELECT mode FROM text_modes WHERE name = 'phoneservice')) AS phoneservice,
    coalesce(multiplelines, (SELECT mode FROM text_modes WHERE name = 'multiplelines')) AS multiplelines,
    coalesce(internetservice, (SELECT mode FROM text_modes WHERE name = 'internetservice')) AS internetservice,
    coalesce(onlinesecurity, (SELECT mode FROM text_modes WHERE name = 'onlinesecurity')) AS onlinesecurity,
    coalesce(onlinebackup, (SELECT mode FROM text_modes WHERE name = 'onlinebackup')) AS onlinebackup,
    coalesce(deviceprotection, (SELECT mode FROM text_modes WHERE name = 'deviceprotection')) AS deviceprotection,
    coalesce(techsupport, (SELECT mode FROM text_modes WHERE name = 'techsupport')) AS techsupport,
    coalesce(streamingtv, (SELECT mode FROM text_modes WHERE name = 'streamingtv')) AS streamingtv,
    coalesce(streamingmovies, (SELECT mode FROM text_modes WHERE name = 'streamingmovies')) AS streamingmovies,
    coalesce(contract, (SELECT mode FROM text_modes WHERE name = 'contract')) AS contract,
    coalesce(paperlessbilling, (SELECT mode FROM text_modes WHERE name = 'paperlessbilling')) AS paperlessbilling,
    coalesce(paymentmethod, (SELECT mode FROM text_modes WHERE name = 'paymentmethod')) AS paymentmethod,
    coalesce(if(isnan(monthlycharges), NULL, monthlycharges), (SELECT mode FROM number_modes WHERE name = 'monthlycharges')) AS monthlycharges,
    coalesce(if(isnan(totalcharges), NULL, totalcharges), (SELECT mode FROM number_modes WHERE name = 'totalcharges')) AS totalcharges)
FROM bronze_customers
