SELECT *, lag(snapshot_date) OVER in_time AS previous_date, lag(cash_share) OVER in_time AS previous_cash_share,
       coalesce(cash_share < previous_cash_share / 2, false) AS regressed
FROM (
    SELECT hospital_id, snapshot_date, count(*) AS total_rows, count(discounted_cash) / count(*) AS cash_share,
           count(negotiated_dollar) / count(*) AS negotiated_share
    FROM usable_charges
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY hospital_id ORDER BY snapshot_date)
