SELECT a.hospital_id AS hospital_a, b.hospital_id AS hospital_b, state_code, city, count(*) AS n_shared,
       count(*) FILTER (a.cash_price < b.cash_price) AS n_a_cheaper,
       count(*) FILTER (b.cash_price < a.cash_price) AS n_b_cheaper,
       median(a.cash_price / b.cash_price) AS median_ratio
FROM market_offers a JOIN market_offers b USING (state_code, city, service_key)
WHERE a.hospital_id < b.hospital_id AND a.cash_price > 0 AND b.cash_price > 0
GROUP BY ALL
