SELECT hospital_id, state_code, n_services, price_index,
       if(state_code IS NULL, NULL, rank() OVER (PARTITION BY state_code ORDER BY price_index)) AS state_rank
FROM (
    SELECT hospital_id, count(*) AS n_services, median(cash_price / typical_price) AS price_index
    FROM hospital_service_prices JOIN typical_prices USING (service_key)
    WHERE cash_price > 0 AND n_hospitals >= 2
    GROUP BY ALL
)
LEFT JOIN hospitals USING (hospital_id)
