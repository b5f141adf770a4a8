SELECT hospital_id, hospital_name, mrf_version, mrf_last_updated
FROM (SELECT DISTINCT hospital_id, hospital_name, mrf_version FROM standard_charges)
JOIN (SELECT hospital_id, max(last_updated_on) AS mrf_last_updated FROM stg_standard_charges GROUP BY ALL)
USING (hospital_id)
