SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (VALUES
    ('stg_standard_charges', 'hospital_id', 'not_null', 'error',
     (SELECT count(*) FROM coded_lines WHERE hospital_id IS NULL)),
    ('stg_standard_charges', 'description', 'not_null', 'error',
     (SELECT count(*) FROM coded_lines WHERE description IS NULL)),
    ('dim_hospital', 'hospital_id', 'not_null', 'error',
     (SELECT count(DISTINCT [hospital_name, mrf_version]) FROM coded_lines WHERE hospital_id IS NULL)),
    ('dim_service', 'service_key', 'not_null', 'error',
     (SELECT count(DISTINCT billing_code) FROM coded_lines WHERE service_key IS NULL)),
    ('dim_hospital', 'hospital_id', 'unique', 'error',
     (SELECT count(*) FROM (SELECT 1 FROM coded_lines GROUP BY hospital_id
                            HAVING count(DISTINCT [hospital_name, mrf_version]) > 1))),
    ('dim_service', 'service_key', 'unique', 'error',
     (SELECT count(*) FROM (SELECT 1 FROM coded_lines GROUP BY service_key HAVING count(DISTINCT billing_code) > 1))),
    ('fct_standard_charges', 'hospital_id', 'relationships', 'error',
     (SELECT count(service_key) FROM coded_lines WHERE hospital_id NOT IN (SELECT hospital_id FROM coded_lines))),
    ('fct_standard_charges', 'gross_charge', 'accepted_range', 'warn',
     (SELECT count(service_key) FROM coded_lines SEMI JOIN check_accepted_range USING (line_id)))
) AS checks(model, column_name, check_name, severity, failures)
