SELECT DISTINCT line_id, snapshot_date, hospital_id, hospital_name, last_updated_on, mrf_version, description,
       lower(setting) AS setting, code_1, upper(code_1_type) AS code_1_type, code_2,
       upper(code_2_type) AS code_2_type, p.gross_charge, p.discounted_cash, payer_name, plan_name,
       p.negotiated_dollar, p.negotiated_percentage, negotiated_algorithm, methodology, p.min_charge, p.max_charge
FROM typed_lines JOIN clean_prices p USING (line_id)
