SELECT child_table, hospital_id, count(*) AS n_rows
FROM (
    SELECT 'standard_charges' AS child_table, hospital_id FROM standard_charges
    UNION ALL SELECT 'charge_lines', hospital_id FROM charge_lines
    UNION ALL SELECT 'raw_files', hospital_id FROM raw_files
)
WHERE hospital_id NOT IN (SELECT hospital_id FROM hospitals)
GROUP BY ALL
