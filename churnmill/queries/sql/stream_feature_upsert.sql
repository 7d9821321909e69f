WITH newest AS (
    SELECT * FROM customer_updates
    WHERE customerid IS NOT NULL AND churnstring IN ('Yes', 'No')
      AND NOT isnan(seniorcitizen + tenure + monthlycharges + totalcharges)
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY updated_at DESC, update_id DESC) = 1
), indicators AS (
    PIVOT (${update_values}) ON feature IN (
        gender_female, gender_male, partner_no, partner_yes, dependents_no, dependents_yes,
        phoneservice_no, phoneservice_yes, multiplelines_no, multiplelines_nophoneservice,
        multiplelines_yes, internetservice_dsl, internetservice_fiberoptic, internetservice_no,
        onlinesecurity_no, onlinesecurity_nointernetservice, onlinesecurity_yes, onlinebackup_no,
        onlinebackup_nointernetservice, onlinebackup_yes, deviceprotection_no,
        deviceprotection_nointernetservice, deviceprotection_yes, techsupport_no,
        techsupport_nointernetservice, techsupport_yes, streamingtv_no, streamingtv_nointernetservice,
        streamingtv_yes, streamingmovies_no, streamingmovies_nointernetservice, streamingmovies_yes,
        contract_month_to_month, contract_oneyear, contract_twoyear, paperlessbilling_no,
        paperlessbilling_yes, paymentmethod_banktransfer_automatic, paymentmethod_creditcard_automatic,
        paymentmethod_electroniccheck, paymentmethod_mailedcheck)
    USING max(value::BIGINT) GROUP BY id
)
SELECT customerid, seniorcitizen, tenure, monthlycharges, totalcharges, (churnstring = 'Yes')::INT AS churn,
       indicators.* EXCLUDE (id), update_id, updated_at
FROM newest JOIN indicators ON id = update_id
