SELECT hospital_id, service_key, min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to,
       cash_price, count(*) AS n_snapshots, valid_to IS NULL AS is_current
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
                  OVER (PARTITION BY hospital_id, service_key ORDER BY snapshot_date) AS period
    FROM (
        SELECT *, lag(snapshot_date) OVER offer = previous_date
                  AND lag(cash_price) OVER offer IS NOT DISTINCT FROM cash_price AS goes_on
        FROM snapshot_prices JOIN snapshot_calendar USING (hospital_id, snapshot_date)
        WINDOW offer AS (PARTITION BY hospital_id, service_key ORDER BY snapshot_date)
    )
)
GROUP BY hospital_id, service_key, period, cash_price
