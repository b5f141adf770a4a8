SELECT needle, (row_number() OVER (PARTITION BY needle ORDER BY service_key))::INTEGER AS result_rank,
       n_requests, service_key, canonical_description, spread
FROM search_needles
JOIN service_rollup ON contains(lower(canonical_description), needle) OR contains(billing_code, needle)
WHERE needle <> ''
QUALIFY result_rank <= 12
UNION ALL
SELECT needle, result_rank, n_requests, service_key, canonical_description, spread
FROM search_needles JOIN top_spread_services ON needle = ''
