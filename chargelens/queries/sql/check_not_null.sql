SELECT DISTINCT line_id, column_name, hospital_id, snapshot_date, raw_value
FROM (
    SELECT *, unnest(['hospital_id', 'description']) AS column_name, unnest([hospital_id, description]) AS raw_value
    FROM charge_lines
)
WHERE regexp_full_match(lower(coalesce(raw_value, '')), '[\s\x0B\x85\p{Z}]*(n/a|na|null|none|-)?[\s\x0B\x85\p{Z}]*')
