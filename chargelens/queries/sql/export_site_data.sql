SELECT dataset, key AS field, count(*) AS n_objects, count(*) FILTER (value IS NULL) AS n_null,
       sum(try_cast(value AS DOUBLE)) FILTER (
           regexp_matches(key, 'charge|price|negotiated|spread|^n_|^pct_|^distinct_|^total_')) AS total
FROM (
    SELECT 'comparison' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM comparable_services) UNPIVOT INCLUDE NULLS (value FOR key IN (*))
    UNION ALL
    SELECT 'variation', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_price_variation) UNPIVOT INCLUDE NULLS (value FOR key IN (*))
    UNION ALL
    SELECT 'cash_vs_negotiated', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_cash_vs_negotiated) UNPIVOT INCLUDE NULLS (value FOR key IN (*))
    UNION ALL
    SELECT 'hospitals', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hospital_quality) UNPIVOT INCLUDE NULLS (value FOR key IN (*))
)
GROUP BY ALL
