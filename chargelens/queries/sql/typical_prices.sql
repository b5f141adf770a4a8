-- The median of each service's positive cash prices.
SELECT service_key, count(*) AS n_hospitals, median(cash_price) AS typical_price
FROM hospital_service_prices
WHERE cash_price > 0
GROUP BY ALL
