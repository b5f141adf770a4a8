SELECT hospital_id, snapshot_date, service_key, count(*) AS n_lines, max(gross_charge) AS gross_charge,
       max(discounted_cash) AS cash_price, min(negotiated_dollar) AS min_negotiated,
       max(negotiated_dollar) AS max_negotiated, median(negotiated_dollar) AS median_negotiated
FROM coded_lines
WHERE is_usable AND service_key IS NOT NULL
GROUP BY ALL
