-- uses: vehicle_enriched
SELECT md5(licence_plate) AS vehicle_sk, licence_plate, brand, trade_name, vehicle_type, body_type, powertrain_class,
    fuel_combination, first_admission_date, first_nl_registration_date, current_registration_date, nl_registration_year,
    make_date(nl_registration_year, month(first_nl_registration_date), 1) AS nl_registration_month,
    catalogue_price_eur, co2_combined_gkm, net_max_power_kw, electric_range_km, kerb_weight_kg, engine_displacement_cc,
    is_import, is_exported, apk_expired, apk_expiry_date,
    2026 - nl_registration_year AS vehicle_age_years, _extracted_at
FROM vehicle_enriched
WHERE nl_registration_year IS NOT NULL
