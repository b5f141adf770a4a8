SELECT hospital_id, price_column,
       count(*) FILTER (amount >= 0 AND amount <> 999999999 AND isfinite(amount)) AS n_kept,
       count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (amount < 0) AS n_negative,
       count(*) FILTER (amount = 999999999) AS n_sentinel,
       count(*) - n_kept - n_missing - n_negative - n_sentinel AS n_unparsable
FROM (
    SELECT hospital_id, price_column,
           regexp_replace(cell, '[$,\s\x0B\x85\p{Z}]', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(bare AS DOUBLE) END AS amount,
           regexp_full_match(lower(coalesce(cell, '')),
                             '[\s\x0B\x85\p{Z}]*(n/a|na|null|none|-)?[\s\x0B\x85\p{Z}]*') AS is_missing
    FROM (SELECT DISTINCT * FROM charge_lines) UNPIVOT INCLUDE NULLS (cell FOR price_column IN (
        gross_charge, discounted_cash, negotiated_dollar, negotiated_percentage, min_charge, max_charge))
)
GROUP BY hospital_id, price_column
