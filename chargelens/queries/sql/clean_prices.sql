SELECT line_id,
       CASE WHEN COLUMNS(* EXCLUDE line_id) >= 0 AND isfinite(COLUMNS(* EXCLUDE line_id))
            THEN nullif(COLUMNS(* EXCLUDE line_id), 999999999) END
FROM (
    SELECT line_id, gross_charge, discounted_cash, negotiated_dollar, negotiated_percentage, min_charge, max_charge
    FROM typed_lines
)
