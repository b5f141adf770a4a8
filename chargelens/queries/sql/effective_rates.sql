SELECT service_key, hospital_id, count(negotiated_dollar) AS n_stated, count(derived) AS n_derived,
       count(*) - n_stated - n_derived AS n_unpriced, median(negotiated_dollar) AS median_stated,
       median(coalesce(negotiated_dollar, derived)) AS median_effective
FROM (
    SELECT *, if(negotiated_dollar IS NULL, gross_charge * negotiated_percentage / 100, NULL) AS derived
    FROM coded_charges
)
WHERE service_key IS NOT NULL
GROUP BY service_key, hospital_id
