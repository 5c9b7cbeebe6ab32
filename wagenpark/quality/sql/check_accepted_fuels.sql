-- uses: stage_fuel
SELECT fuel_type, count(*) AS row_count, count(DISTINCT licence_plate) AS plates, 'warn' AS severity
FROM stage_fuel
WHERE fuel_type NOT IN ('Benzine', 'Diesel', 'Elektriciteit', 'Lpg', 'Cng', 'Alcohol', 'Waterstof')
GROUP BY fuel_type
