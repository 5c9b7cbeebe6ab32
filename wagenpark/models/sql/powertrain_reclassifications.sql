-- uses: fuel_per_extract
SELECT later.licence_plate, later._extracted_at AS changed_at,
    earlier.fuel_combination AS old_combination, later.fuel_combination AS new_combination,
    earlier.powertrain_class AS old_class, later.powertrain_class AS new_class
FROM fuel_per_extract later
ASOF JOIN fuel_per_extract earlier
    ON later.licence_plate = earlier.licence_plate AND later._extracted_at > earlier._extracted_at
WHERE later.fuel_combination IS DISTINCT FROM earlier.fuel_combination
