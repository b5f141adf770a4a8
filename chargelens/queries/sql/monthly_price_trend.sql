WITH closing AS (
    SELECT hospital_id, date_trunc('month', snapshot_date)::DATE AS month_start, max(snapshot_date) AS snapshot_date
    FROM charge_lines
    GROUP BY ALL
),
priced AS (SELECT * FROM closing JOIN snapshot_prices USING (hospital_id, snapshot_date) WHERE cash_price > 0),
pairs AS (
    SELECT b.month_start, a.cash_price AS old_cash, b.cash_price AS new_cash
    FROM priced a JOIN priced b USING (hospital_id, service_key)
    WHERE b.month_start = a.month_start + INTERVAL 1 MONTH
)
SELECT month_start, count(new_cash) AS n_pairs, count(*) FILTER (new_cash > old_cash) AS n_raised,
       count(*) FILTER (new_cash < old_cash) AS n_lowered, coalesce(geomean(new_cash / old_cash), 1) AS monthly_ratio,
       100 * product(monthly_ratio) OVER (ORDER BY month_start) AS price_index
FROM (SELECT DISTINCT month_start FROM closing) LEFT JOIN pairs USING (month_start)
GROUP BY month_start
