SELECT ['system', 'state', NULL, 'all'][grouping(state_code, health_system) + 1] AS level, state_code, health_system,
       count(DISTINCT h.hospital_id) AS n_hospitals, count(DISTINCT c.hospital_id) AS n_publishing,
       count(DISTINCT c.hospital_id) FILTER (discounted_cash IS NOT NULL) AS n_with_cash,
       count(c.hospital_id) AS total_rows, count(discounted_cash) / nullif(total_rows, 0) AS cash_share,
       count(negotiated_dollar) / nullif(total_rows, 0) AS negotiated_share
FROM hospitals h LEFT JOIN standard_charges c ON c.hospital_id = h.hospital_id
GROUP BY ROLLUP (state_code, health_system)
