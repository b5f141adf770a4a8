WITH basket AS (SELECT DISTINCT billing_code || '-' || billing_code_type AS service_key FROM shoppable_services),
listed AS (
    SELECT * FROM basket JOIN hospital_service_prices USING (service_key) LEFT JOIN typical_prices USING (service_key)
)
SELECT hospital_id, count(service_key) AS n_listed, count(*) FILTER (cash_price > 0) AS n_priced,
       (SELECT count(*) FROM basket) - n_priced AS n_missing,
       sum(cash_price) FILTER (cash_price > 0) AS cash_total,
       sum(typical_price) FILTER (cash_price > 0) AS typical_total, cash_total / typical_total AS cost_ratio
FROM hospitals LEFT JOIN listed USING (hospital_id)
GROUP BY hospital_id
