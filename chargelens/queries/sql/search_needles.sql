-- The distinct search terms, trimmed and lower-cased.
SELECT lower(regexp_replace(coalesce(term, ''), '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS needle,
       count(*) AS n_requests
FROM search_requests
GROUP BY ALL
