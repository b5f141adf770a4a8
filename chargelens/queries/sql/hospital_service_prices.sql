SELECT service_key, hospital_id, max(gross_charge) AS gross_charge, max(discounted_cash) AS cash_price,
       min(negotiated_dollar) AS min_negotiated, max(negotiated_dollar) AS max_negotiated,
       median(negotiated_dollar) AS median_negotiated, count(DISTINCT payer_name) AS n_payers
FROM fct_standard_charges
GROUP BY ALL
