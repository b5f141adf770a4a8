SELECT service_key, count(*) AS n_hospitals, count(*) FILTER (inpatient > outpatient) AS n_inpatient_higher,
       median(inpatient / outpatient) AS median_ratio
FROM (
    SELECT service_key, hospital_id, max(discounted_cash) FILTER (setting = 'inpatient') AS inpatient,
           max(discounted_cash) FILTER (setting = 'outpatient') AS outpatient
    FROM fct_standard_charges
    GROUP BY ALL
)
WHERE inpatient > 0 AND outpatient > 0
GROUP BY ALL
