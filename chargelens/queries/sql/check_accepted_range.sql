SELECT DISTINCT line_id, raw.hospital_id, raw.snapshot_date, raw.gross_charge AS raw_value, typed.gross_charge
FROM charge_lines raw JOIN typed_lines typed USING (line_id)
WHERE typed.gross_charge < 0 AND isfinite(typed.gross_charge)
