WITH newest(source_table, last_extracted_at) AS (
    SELECT 'raw_vehicles', max(_extracted_at) FROM raw_vehicles
    UNION ALL SELECT 'raw_fuel', max(_extracted_at) FROM raw_fuel
    UNION ALL SELECT 'raw_body', max(_extracted_at) FROM raw_body
)
SELECT *, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_extracted_at)) / 3600e6 AS age_hours,
    if(coalesce(age_hours > 168, true), 'error', if(age_hours > 48, 'warn', 'pass')) AS status
FROM newest
