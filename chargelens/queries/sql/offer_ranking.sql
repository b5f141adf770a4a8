SELECT service_key, hospital_id, cash_price,
       row_number() OVER (PARTITION BY service_key ORDER BY cash_price NULLS LAST, hospital_id) AS offer_rank,
       coalesce(cash_price = min_cash_price, false) AS is_best,
       (cash_price - min_cash_price) / nullif(max_cash_price - min_cash_price, 0) AS price_position
FROM hospital_service_prices JOIN service_rollup USING (service_key)
