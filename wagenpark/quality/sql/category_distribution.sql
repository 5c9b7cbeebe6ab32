-- uses: stage_fuel, vehicle_enriched
WITH categories(column_name, category) AS (
    SELECT 'fuel_type', fuel_type FROM stage_fuel
    UNION ALL SELECT 'fuel_combination', fuel_combination FROM vehicle_enriched
    UNION ALL SELECT 'powertrain_class', powertrain_class FROM vehicle_enriched
)
SELECT *, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM categories
GROUP BY column_name, category
