SELECT hospital_id, service_key, setting, payer_name, plan_name, count(*) AS n_rows,
       count(DISTINCT negotiated_dollar) AS n_rates, min(negotiated_dollar) AS min_rate,
       max(negotiated_dollar) AS max_rate, if(min_rate = max_rate, 'repeat', 'conflict') AS kind
FROM fct_standard_charges
WHERE payer_name IS NOT NULL AND negotiated_dollar IS NOT NULL
GROUP BY hospital_id, service_key, setting, payer_name, plan_name
HAVING n_rows >= 2
