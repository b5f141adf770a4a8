SELECT model, kind, status, if(status = 'skipped', NULL, n_rows) AS n_rows
FROM (
    SELECT *, if(hospital_repeats OR service_repeats, 'skipped', 'built') AS marts
    FROM (SELECT count(*) > count(DISTINCT hospital_id) AS hospital_repeats FROM dim_hospital),
         (SELECT count(*) > count(DISTINCT service_key) AS service_repeats FROM dim_service)
), LATERAL (
    SELECT 'stg_standard_charges', 'view', 'built', (SELECT count(*) FROM stg_standard_charges)
    UNION ALL
    SELECT 'dim_hospital', 'view', if(hospital_repeats, 'failed', 'built'), (SELECT count(*) FROM dim_hospital)
    UNION ALL
    SELECT 'dim_service', 'view', if(service_repeats, 'failed', 'built'), (SELECT count(*) FROM dim_service)
    UNION ALL
    SELECT 'fct_standard_charges', 'view', if(service_repeats, 'skipped', 'built'),
           (SELECT count(*) FROM fct_standard_charges)
    UNION ALL
    SELECT 'mart_cash_price_comparison', 'table', marts, (SELECT count(*) FROM mart_cash_price_comparison)
    UNION ALL
    SELECT 'mart_price_variation', 'table', marts, (SELECT count(*) FROM mart_price_variation)
    UNION ALL
    SELECT 'mart_cash_vs_negotiated', 'table', marts, (SELECT count(*) FROM mart_cash_vs_negotiated)
) AS models(model, kind, status, n_rows)
