WITH items AS (
    SELECT description, count(*) AS n_rows,
           list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS words
    FROM stg_standard_charges
    WHERE billing_code IS NULL
    GROUP BY description
),
names AS (
    SELECT service_key, list_distinct(regexp_extract_all(lower(canonical_description), '[\p{L}\p{Nd}]+')) AS words
    FROM dim_service
),
scored AS (
    SELECT description, service_key,
           count(DISTINCT word) / (len(i.words) + len(n.words) - count(DISTINCT word)) AS similarity
    FROM (SELECT *, unnest(words) AS word FROM items) i
    JOIN (SELECT *, unnest(words) AS word FROM names) n USING (word)
    GROUP BY description, service_key, i.words, n.words
    HAVING similarity >= 0.6
)
SELECT DISTINCT ON (description) description, n_rows, service_key, similarity
FROM items LEFT JOIN scored USING (description)
ORDER BY similarity DESC, service_key
