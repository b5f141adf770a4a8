SELECT 'dim_hospital' AS model, hospital_id AS key_value, count(DISTINCT [hospital_name, mrf_version]) AS n_rows
FROM usable_charges GROUP BY ALL HAVING n_rows > 1
UNION ALL
SELECT 'dim_service', service_key, count(DISTINCT billing_code) AS n_rows
FROM coded_lines WHERE is_usable GROUP BY ALL HAVING n_rows > 1
