-- Each hospital's snapshot dates with their neighbours.
SELECT *, lag(snapshot_date) OVER in_time AS previous_date, lead(snapshot_date) OVER in_time AS next_date
FROM (SELECT DISTINCT hospital_id, snapshot_date FROM charge_lines)
WINDOW in_time AS (PARTITION BY hospital_id ORDER BY snapshot_date)
