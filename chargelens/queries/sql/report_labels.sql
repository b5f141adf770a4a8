SELECT service_key, hospital_id, hospital_label,
       coalesce(if(COLUMNS('^amount_(.*)') < 0, '$-', '$')
                || format('{:,}', round(abs(COLUMNS('^amount_(.*)')))::BIGINT), '—') AS '\1_label'
FROM (
    SELECT service_key, hospital_id, coalesce(nullif(short_name, ''), hospital_name) AS hospital_label,
           cash_price AS amount_cash, median_negotiated AS amount_median,
           round((cash_price - median_negotiated) * 100) / 100 AS amount_difference
    FROM comparable_services LEFT JOIN short_names USING (hospital_name)
)
