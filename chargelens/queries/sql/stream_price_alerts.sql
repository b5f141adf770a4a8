SELECT line_id, hospital_id, snapshot_date, service_key, discounted_cash, typical_price,
       CASE WHEN discounted_cash > 5 * typical_price THEN 'high'
            WHEN discounted_cash * 5 < typical_price THEN 'low' END AS direction
FROM coded_lines JOIN typical_prices USING (service_key)
WHERE is_usable AND n_hospitals >= 3 AND direction IS NOT NULL
