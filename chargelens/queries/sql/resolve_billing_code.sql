SELECT hospital_id, code_1, code_1_type, code_2, code_2_type, billing_code, billing_code_type, service_key
FROM coded_charges
