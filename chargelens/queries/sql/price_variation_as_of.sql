SELECT as_of, service_key, count(cash_price) AS n_hospitals, min(cash_price) AS min_cash_price,
       max(cash_price) AS max_cash_price, max_cash_price / nullif(min_cash_price, 0) AS spread
FROM (
    SELECT as_of, hospital_id, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT last_day(date_trunc('quarter', snapshot_date) + INTERVAL 2 MONTH) AS as_of FROM charge_lines)
    JOIN snapshot_calendar ON snapshot_date <= as_of
    GROUP BY ALL
)
JOIN snapshot_prices USING (hospital_id, snapshot_date)
GROUP BY as_of, service_key
HAVING n_hospitals >= 2
