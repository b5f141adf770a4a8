SELECT service_key, billing_code, billing_code_type, canonical_description, setting, hospital_name, gross_charge,
       cash_price, min_negotiated, max_negotiated, median_negotiated, n_payers, hospital_id
FROM hospital_service_prices JOIN dim_service USING (service_key) JOIN dim_hospital USING (hospital_id)
