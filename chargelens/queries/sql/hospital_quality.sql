SELECT h.*, total_rows, pct_cash_price_present, pct_gross_present, pct_negotiated_dollar_present,
       pct_rows_with_cpt, distinct_services, distinct_payers
FROM dim_hospital h JOIN quality_scorecard USING (hospital_id)
