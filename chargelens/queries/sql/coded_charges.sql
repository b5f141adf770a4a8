-- The staged charges with their billing code.
SELECT *, ['CPT', 'HCPCS', 'MS-DRG', 'DRG', 'APR-DRG'] AS billable,
       coalesce(if(code_1_type IN billable, code_1, NULL), if(code_2_type IN billable, code_2, NULL)) AS billing_code,
       CASE WHEN code_1_type IN billable THEN code_1_type
            WHEN code_2_type IN billable THEN code_2_type END AS billing_code_type,
       billing_code || '-' || billing_code_type AS service_key
FROM standard_charges
