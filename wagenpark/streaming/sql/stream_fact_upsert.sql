-- uses: typed_vehicles, fuel_by_vehicle, primary_body
WITH last_dated AS (
    SELECT DISTINCT ON (licence_plate) * FROM typed_vehicles
    WHERE licence_plate IS NOT NULL AND first_nl_registration_date IS NOT NULL
    ORDER BY licence_plate, _extracted_at DESC, row_id DESC
)
SELECT md5(licence_plate) AS vehicle_sk, licence_plate, brand, trade_name, vehicle_type, body_type,
    ifnull(powertrain_class, 'Unknown') AS powertrain_class, fuel_combination,
    first_admission_date, first_nl_registration_date, current_registration_date,
    year(first_nl_registration_date)::INT AS nl_registration_year,
    make_date(nl_registration_year, month(first_nl_registration_date), 1) AS nl_registration_month,
    catalogue_price_eur, co2_combined_gkm, net_max_power_kw, electric_range_km, kerb_weight_kg, engine_displacement_cc,
    first_nl_registration_date - first_admission_date > 60 AS is_import, export_indicator = 'JA' AS is_exported,
    apk_expiry_date < DATE '2026-07-01' AS apk_expired, apk_expiry_date,
    2026 - nl_registration_year AS vehicle_age_years, _extracted_at
FROM last_dated NATURAL LEFT JOIN fuel_by_vehicle NATURAL LEFT JOIN primary_body
