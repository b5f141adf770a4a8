WITH entries AS (
    SELECT hospital_id, service_key, gross_charge, count(*) OVER (PARTITION BY hospital_id) AS size
    FROM hospital_service_prices
    WHERE gross_charge > 0
    QUALIFY size >= 10
)
SELECT a.hospital_id AS hospital_a, b.hospital_id AS hospital_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM entries a JOIN entries b USING (service_key, gross_charge)
WHERE a.hospital_id < b.hospital_id
GROUP BY a.hospital_id, b.hospital_id, a.size, b.size
HAVING similarity >= 0.5
