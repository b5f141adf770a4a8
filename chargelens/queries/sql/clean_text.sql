SELECT line_id, hospital_name, last_updated_on, mrf_version, description, setting, code_1, code_1_type,
       code_2, code_2_type, payer_name, plan_name, negotiated_algorithm, methodology
FROM typed_lines
