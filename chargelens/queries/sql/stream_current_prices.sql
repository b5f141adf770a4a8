SELECT hospital_id, service_key, snapshot_date, n_lines, gross_charge, cash_price, min_negotiated, max_negotiated
FROM snapshot_prices JOIN snapshot_calendar USING (hospital_id, snapshot_date)
WHERE next_date IS NULL
