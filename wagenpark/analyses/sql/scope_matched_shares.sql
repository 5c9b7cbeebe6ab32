-- uses: reported
WITH scoped AS (
    SELECT 'all' AS scope_name, * FROM reported
    UNION ALL SELECT 'not_import', * FROM reported WHERE NOT is_import
    UNION ALL SELECT 'unknown_kept', * FROM reported WHERE NOT coalesce(is_import, false)
)
SELECT scope_name, registration_year, powertrain_class, count(*) AS vehicles,
    (sum(count(*)) OVER (PARTITION BY scope_name, registration_year))::BIGINT AS year_total_vehicles,
    round((100 * vehicles / year_total_vehicles)::DECIMAL(24, 11), 2)::DOUBLE AS share_of_year_pct
FROM scoped
GROUP BY scope_name, registration_year, powertrain_class
