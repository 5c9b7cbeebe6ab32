-- uses: merge_vehicle_extracts, stage_vehicles
SELECT DISTINCT 'raw_vehicles' AS model, 'kenteken' AS column_name, 'error' AS severity, row_id,
    NULL::VARCHAR AS licence_plate, NULL::VARCHAR AS raw_value
FROM raw_vehicles
WHERE kenteken IS NULL
UNION ALL
SELECT 'stage_vehicles', 'first_nl_registration_date', 'warn', row_id, kenteken,
    datum_eerste_tenaamstelling_in_nederland
FROM merge_vehicle_extracts JOIN stage_vehicles ON kenteken = licence_plate
WHERE first_nl_registration_date IS NULL
