SELECT service_key, billing_code, canonical_description, hospital_name, cash_price, median_negotiated,
       round(difference * 100) / 100 + 0.0 AS cash_minus_median_negotiated, difference < 0 AS cash_beats_insurance
FROM (SELECT *, cash_price - median_negotiated AS difference FROM mart_cash_price_comparison)
WHERE difference IS NOT NULL
