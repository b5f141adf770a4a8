SELECT hospital_id, snapshot_date, service_key, previous_date,
       CASE WHEN old_lines IS NULL THEN 'added' WHEN n_lines IS NULL THEN 'removed'
            WHEN old_cash IS DISTINCT FROM cash_price THEN 'repriced' END AS change,
       old_cash, cash_price AS new_cash, cash_price / nullif(old_cash, 0) AS change_ratio
FROM snapshot_prices
FULL JOIN (
    SELECT hospital_id, next_date AS snapshot_date, service_key, n_lines AS old_lines, cash_price AS old_cash
    FROM snapshot_prices JOIN snapshot_calendar USING (hospital_id, snapshot_date)
) USING (hospital_id, snapshot_date, service_key)
JOIN snapshot_calendar USING (hospital_id, snapshot_date)
WHERE previous_date IS NOT NULL AND change IS NOT NULL
