SELECT (row_number() OVER (ORDER BY spread_ratio DESC NULLS LAST, service_key))::INTEGER AS result_rank,
       service_key, billing_code, canonical_description, min_cash_price, max_cash_price, spread_ratio
FROM mart_price_variation
QUALIFY result_rank <= 10
