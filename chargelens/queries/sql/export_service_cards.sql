SELECT
    service_key,
    row_number() OVER (
        PARTITION BY service_key
        ORDER BY cash_price NULLS LAST, hospital_id, hospital_name NULLS LAST, billing_code
    ) AS offer_no,
    (offer_no + 24) // 25 AS page_no,
    (count(*) OVER (PARTITION BY service_key) + 24) // 25 AS n_pages,
    * EXCLUDE (service_key)
FROM comparable_services
