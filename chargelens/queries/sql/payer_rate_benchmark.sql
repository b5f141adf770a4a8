SELECT payer, count(*) AS n_rates, count(DISTINCT hospital_id) AS n_hospitals,
       count(DISTINCT service_key) AS n_services, median(rate / median_negotiated) AS median_ratio
FROM (
    SELECT service_key, hospital_id, lower(payer_name) AS payer, median(negotiated_dollar) AS rate
    FROM fct_standard_charges
    WHERE payer_name IS NOT NULL AND negotiated_dollar IS NOT NULL
    GROUP BY ALL
)
JOIN hospital_service_prices USING (service_key, hospital_id)
WHERE median_negotiated > 0
GROUP BY ALL
