SELECT (row_number() OVER (
           ORDER BY cash_minus_median_negotiated, service_key, hospital_name NULLS LAST, cash_price, median_negotiated
       ))::INTEGER AS result_rank,
       service_key, canonical_description, hospital_name, cash_price, median_negotiated, cash_minus_median_negotiated
FROM mart_cash_vs_negotiated
WHERE cash_beats_insurance
QUALIFY result_rank <= 10
