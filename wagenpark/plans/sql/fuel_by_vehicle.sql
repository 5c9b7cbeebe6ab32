-- uses: fuel_per_extract
SELECT licence_plate, fuel_combination, distinct_fuel_count, fuel_row_count, co2_combined_gkm, co2_weighted_gkm,
    net_max_power_kw, electric_range_km, range_km, euro_emission_standard, hybrid_class, has_electric, has_combustion,
    powertrain_class
FROM fuel_per_extract
QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY licence_plate) AND fuel_row_count > 0
