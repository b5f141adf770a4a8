SELECT * FROM mart_cash_price_comparison SEMI JOIN service_rollup USING (service_key)
