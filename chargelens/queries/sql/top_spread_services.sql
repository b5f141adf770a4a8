SELECT (row_number() OVER (ORDER BY coalesce(spread, 0) DESC, service_key))::INTEGER AS result_rank,
       service_key, canonical_description, n_priced, min_cash_price, max_cash_price, spread
FROM service_rollup
QUALIFY result_rank <= 6
