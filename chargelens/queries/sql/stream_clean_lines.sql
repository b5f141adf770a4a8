SELECT hospital_id, snapshot_date, count(*) FILTER (is_usable) AS n_usable,
       count(*) FILTER (description IS NULL) AS n_no_description, count(*) - n_usable - n_no_description AS n_no_code,
       count(*) FILTER (epoch(received_at) >= epoch(snapshot_date + 7)) AS n_late
FROM coded_lines JOIN (SELECT DISTINCT line_id, received_at FROM charge_lines) USING (line_id)
GROUP BY hospital_id, snapshot_date
