SELECT service_key, s.billing_code, s.canonical_description, setting, n_priced AS n_hospitals,
       min_cash_price, max_cash_price, round(spread * 100) / 100 AS spread_ratio,
       round((max_cash_price - min_cash_price) * 100) / 100 AS absolute_spread
FROM service_rollup JOIN named_services s USING (service_key)
