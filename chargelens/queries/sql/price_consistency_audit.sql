SELECT hospital_id, count(*) AS total_rows, count(nullif(COLUMNS(* EXCLUDE hospital_id), false))
FROM (
    SELECT hospital_id, discounted_cash > gross_charge AS cash_above_gross,
           negotiated_dollar > gross_charge AS rate_above_gross, negotiated_dollar < min_charge AS rate_below_min,
           negotiated_dollar > max_charge AS rate_above_max, min_charge > max_charge AS min_above_max,
           payer_name IS NOT NULL AND coalesce(negotiated_dollar, negotiated_percentage) IS NULL
               AND negotiated_algorithm IS NULL AS payer_without_rate,
           cash_above_gross OR rate_above_gross OR rate_below_min OR rate_above_max OR min_above_max
               OR payer_without_rate AS flagged_rows
    FROM standard_charges
)
GROUP BY hospital_id
