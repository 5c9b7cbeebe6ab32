-- uses: typed_vehicles, typed_fuel, check_unique_plates
WITH findings(_extracted_at, kind) AS (
    SELECT _extracted_at,
        if(licence_plate IS NULL, 'null plate', if(first_nl_registration_date IS NULL, 'undated', NULL))
    FROM typed_vehicles
    UNION ALL SELECT _extracted_at, 'repeated plate' FROM check_unique_plates
    UNION ALL SELECT _extracted_at, NULL FROM raw_fuel
    UNION ALL SELECT _extracted_at, 'repeated fuel key'
    FROM typed_fuel GROUP BY _extracted_at, licence_plate, fuel_sequence HAVING count(*) > 1
    UNION ALL SELECT _extracted_at, 'unlisted'
    FROM typed_fuel WHERE fuel_type NOT IN ('Benzine', 'Diesel', 'Elektriciteit', 'Lpg', 'Cng', 'Alcohol', 'Waterstof')
)
SELECT _extracted_at,
    count(*) FILTER (kind = 'null plate') AS null_plates,
    count(*) FILTER (kind = 'repeated plate') AS repeated_plates,
    count(*) FILTER (kind = 'repeated fuel key') AS repeated_fuel_keys,
    count(*) FILTER (kind = 'undated') AS undated_vehicles,
    count(*) FILTER (kind = 'unlisted') AS unlisted_fuels,
    if(null_plates + repeated_plates + repeated_fuel_keys > 0, 'error', if(count(kind) > 0, 'warn', 'pass')) AS status
FROM findings
GROUP BY _extracted_at
