-- uses: vehicle_enriched
SELECT origin, powertrain_class, count(*) AS vehicles,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share_of_origin_pct,
    median((first_nl_registration_date - first_admission_date)::DOUBLE) AS median_lag_days,
    avg(co2_combined_gkm) AS avg_co2_gkm
FROM (SELECT *, if(is_import IS NULL, 'unknown', if(is_import, 'import', 'domestic')) AS origin FROM vehicle_enriched)
GROUP BY origin, powertrain_class
