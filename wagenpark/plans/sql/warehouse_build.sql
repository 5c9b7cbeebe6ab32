-- uses: data_test_suite
WITH RECURSIVE lineage(model, input) AS (
    VALUES ('fuel_by_vehicle', 'stage_fuel'), ('vehicle_enriched', 'stage_vehicles'),
        ('vehicle_enriched', 'fuel_by_vehicle'), ('vehicle_enriched', 'stage_body'),
        ('brand_dimension', 'vehicle_enriched'), ('registration_fact', 'vehicle_enriched'),
        ('electrification_mart', 'registration_fact')
), skipped(model) AS (
    SELECT model FROM lineage WHERE input IN (SELECT model FROM data_test_suite WHERE status = 'error')
    UNION SELECT lineage.model FROM lineage JOIN skipped ON input = skipped.model
), sizes(model, row_count) AS (
    SELECT 'stage_vehicles', count(*) FROM stage_vehicles
    UNION ALL SELECT 'stage_fuel', count(*) FROM stage_fuel
    UNION ALL SELECT 'stage_body', count(*) FROM stage_body
    UNION ALL SELECT 'fuel_by_vehicle', count(*) FROM fuel_by_vehicle
    UNION ALL SELECT 'vehicle_enriched', count(*) FROM vehicle_enriched
    UNION ALL SELECT 'brand_dimension', count(*) FROM brand_dimension
    UNION ALL SELECT 'registration_fact', count(*) FROM registration_fact
    UNION ALL SELECT 'electrification_mart', count(*) FROM electrification_mart
)
SELECT model, arg_max(status, list_position(['pass', 'warn', 'error'], status)) AS status, row_count,
    count(*)::INT AS tests_run, (count(*) FILTER (failures > 0))::INT AS tests_failed
FROM sizes JOIN data_test_suite USING (model) ANTI JOIN skipped USING (model)
GROUP BY model, row_count
UNION ALL SELECT DISTINCT model, 'skipped', NULL::BIGINT, NULL::INT, NULL::INT FROM skipped
