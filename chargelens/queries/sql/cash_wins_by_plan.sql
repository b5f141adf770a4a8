SELECT hospital_id, payer_name, plan_name, count(*) AS n_services, count(*) FILTER (cash_price < rate) AS n_cash_wins,
       coalesce(sum(rate - cash_price) FILTER (cash_price < rate), 0) AS total_saving
FROM (
    SELECT service_key, hospital_id, payer_name, plan_name, median(negotiated_dollar) AS rate
    FROM fct_standard_charges
    WHERE payer_name IS NOT NULL AND negotiated_dollar IS NOT NULL
    GROUP BY ALL
)
JOIN hospital_service_prices USING (service_key, hospital_id)
WHERE cash_price IS NOT NULL
GROUP BY ALL
