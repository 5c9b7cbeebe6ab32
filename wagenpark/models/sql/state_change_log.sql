-- uses: vehicle_state_snapshot
WITH tracked AS (
    SELECT licence_plate, valid_from, valid_to,
        unnest(['current_registration_date', 'apk_expiry_date', 'insured_indicator', 'export_indicator'])
            AS column_name,
        unnest([current_registration_date::VARCHAR, apk_expiry_date::VARCHAR, insured_indicator, export_indicator])
            AS text
    FROM vehicle_state_snapshot
)
SELECT licence_plate, later.valid_from AS changed_at, column_name, earlier.text AS old_value, later.text AS new_value
FROM tracked earlier JOIN tracked later USING (licence_plate, column_name)
WHERE earlier.valid_to = later.valid_from AND earlier.text IS DISTINCT FROM later.text
