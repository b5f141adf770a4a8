SELECT service_key, hospital_id, cash_price, n_hospitals, score, if(score > 0, 'high', 'low') AS direction
FROM (
    SELECT *, 0.6745 * excess / nullif(median(abs(excess)) OVER (PARTITION BY service_key), 0) AS score
    FROM (
        SELECT *, count(*) OVER service AS n_hospitals, ln(cash_price) - median(ln(cash_price)) OVER service AS excess
        FROM hospital_service_prices
        WHERE cash_price > 0
        WINDOW service AS (PARTITION BY service_key)
    )
)
WHERE n_hospitals >= 5 AND abs(score) > 3.5
