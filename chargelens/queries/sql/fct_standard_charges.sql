SELECT hospital_id, service_key, setting, payer_name, plan_name, gross_charge, discounted_cash,
       negotiated_dollar, min_charge, max_charge, methodology
FROM coded_charges
WHERE service_key IS NOT NULL
