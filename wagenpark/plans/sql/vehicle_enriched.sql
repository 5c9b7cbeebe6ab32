-- uses: stage_vehicles, fuel_by_vehicle, primary_body
SELECT licence_plate, vehicle_type, brand, trade_name, body_type, body_type_code, body_configuration, primary_colour,
    first_admission_date, first_nl_registration_date, current_registration_date, apk_expiry_date,
    year(first_nl_registration_date)::INT AS nl_registration_year, year(first_admission_date)::INT AS admission_year,
    catalogue_price_eur, kerb_weight_kg, seat_count, cylinder_count, engine_displacement_cc,
    ifnull(powertrain_class, 'Unknown') AS powertrain_class, fuel_combination, distinct_fuel_count,
    co2_combined_gkm, co2_weighted_gkm, net_max_power_kw, electric_range_km, euro_emission_standard, hybrid_class,
    first_nl_registration_date - first_admission_date > 60 AS is_import,
    apk_expiry_date < DATE '2026-07-01' AS apk_expired, export_indicator = 'JA' AS is_exported, _extracted_at
FROM stage_vehicles NATURAL LEFT JOIN fuel_by_vehicle NATURAL LEFT JOIN primary_body
