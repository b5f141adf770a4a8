SELECT state_code, city, service_key, count(*) AS n_hospitals, min(cash_price) AS min_cash_price,
       median(cash_price) AS median_cash_price, max(cash_price) AS max_cash_price,
       max_cash_price / nullif(min_cash_price, 0) AS spread,
       first(hospital_id ORDER BY cash_price, hospital_id) AS cheapest_hospital_id
FROM market_offers
GROUP BY state_code, city, service_key
HAVING n_hospitals >= 2
