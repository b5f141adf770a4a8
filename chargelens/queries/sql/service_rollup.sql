SELECT service_key, billing_code, billing_code_type, canonical_description,
       count(*) AS n_offers, count(cash_price) AS n_priced,
       min(cash_price) AS min_cash_price, max(cash_price) AS max_cash_price,
       max_cash_price / nullif(min_cash_price, 0) AS spread, coalesce(spread > 1.5, false) AS is_wide,
       string_agg(hospital_id, ',' ORDER BY cash_price NULLS LAST, hospital_id) AS hospital_ids
FROM hospital_service_prices JOIN named_services USING (service_key)
GROUP BY service_key, billing_code, billing_code_type, canonical_description
HAVING n_priced >= 2
