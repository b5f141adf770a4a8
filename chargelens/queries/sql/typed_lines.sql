-- Every delivered line with its text cells cleaned and its price cells read as numbers of any sign.
SELECT line_id, snapshot_date, received_at, hospital_id,
       CASE WHEN lower(COLUMNS('^text_(.*)')) NOT IN ('', 'n/a', 'na', 'null', 'none', '-')
            THEN COLUMNS('^text_(.*)') END AS '\1',
       CASE WHEN regexp_full_match(COLUMNS('^price_(.*)'), '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(COLUMNS('^price_(.*)') AS DOUBLE) END AS '\1'
FROM (
    SELECT line_id, snapshot_date, received_at, hospital_id,
           regexp_replace(
               COLUMNS('^(.*_name|last_updated_on|mrf_version|description|setting|code_.*|.*_algorithm|methodology)$'),
               '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g') AS 'text_\1',
           regexp_replace(
               COLUMNS('^(.*_charge|discounted_cash|negotiated_dollar|negotiated_percentage)$'),
               '[$,\s\x0B\x85\p{Z}]', '', 'g') AS 'price_\1'
    FROM charge_lines
)
