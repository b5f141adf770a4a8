SELECT hospital_id, hospital_name,
       try_cast(replace(regexp_extract(last_updated_on,
           '^[\s\x0B\x85\p{Z}]*([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2})([ T]|[\s\x0B\x85\p{Z}]*$)', 1), '/', '-') AS DATE)
           AS last_updated_on,
       mrf_version, description, setting, billing_code, billing_code_type, gross_charge, discounted_cash,
       payer_name, plan_name, negotiated_dollar, min_charge, max_charge, methodology
FROM coded_charges
