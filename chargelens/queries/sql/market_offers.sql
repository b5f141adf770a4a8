-- The offers with a cash price of the hospitals that lie in a known city.
SELECT state_code, city, service_key, hospital_id, cash_price
FROM hospital_service_prices JOIN hospitals USING (hospital_id)
WHERE cash_price IS NOT NULL AND state_code IS NOT NULL AND city IS NOT NULL
