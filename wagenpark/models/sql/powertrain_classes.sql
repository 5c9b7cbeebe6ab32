-- uses: fuel_by_vehicle
SELECT DISTINCT kenteken AS licence_plate, coalesce(f.powertrain_class, 'Unknown') AS powertrain_class
FROM raw_vehicles LEFT JOIN fuel_by_vehicle f ON kenteken = f.licence_plate
WHERE kenteken IS NOT NULL
