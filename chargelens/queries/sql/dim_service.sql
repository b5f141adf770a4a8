SELECT DISTINCT ON (billing_code, billing_code_type)
       service_key, billing_code, billing_code_type, description AS canonical_description, setting
FROM coded_charges
WHERE service_key IS NOT NULL
GROUP BY service_key, billing_code, billing_code_type, description, setting
ORDER BY count(*) DESC, description NULLS LAST, setting NULLS LAST
