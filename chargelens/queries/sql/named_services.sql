-- One row of the service dimension per key.
SELECT DISTINCT ON (service_key) * FROM dim_service ORDER BY billing_code
