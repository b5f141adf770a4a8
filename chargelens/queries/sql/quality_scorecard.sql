SELECT hospital_id, hospital_name, mrf_version, count(*) AS total_rows,
       round(count(discounted_cash) / count(*) * 100 * 10) / 10 AS pct_cash_price_present,
       round(count(gross_charge) / count(*) * 100 * 10) / 10 AS pct_gross_present,
       round(count(negotiated_dollar) / count(*) * 100 * 10) / 10 AS pct_negotiated_dollar_present,
       round(count(*) FILTER (has_cpt) / nullif(count(has_cpt), 0) * 100 * 10) / 10 AS pct_rows_with_cpt,
       count(DISTINCT [description]) AS distinct_services,
       count(DISTINCT [payer_name]) AS distinct_payers
FROM (SELECT *, code_1_type IN ('CPT', 'HCPCS') OR code_2_type IN ('CPT', 'HCPCS') AS has_cpt FROM standard_charges)
GROUP BY ALL
