-- The full fact as it would be built after each extract (known_at), from the raw rows stamped up to then.
-- uses: vehicles_per_extract, fuel_per_extract, body_entries
WITH known AS (
    SELECT known_at, v.*
    FROM (SELECT DISTINCT _extracted_at AS known_at FROM raw_vehicles)
    JOIN vehicles_per_extract v ON v._extracted_at <= known_at
    QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY known_at, licence_plate)
), bodies AS (
    SELECT licence_plate, _extracted_at, first(body_type ORDER BY body_sequence NULLS LAST, row_id DESC) AS body_type
    FROM body_entries GROUP BY ALL
)
SELECT known_at, md5(v.licence_plate) AS vehicle_sk, v.licence_plate, brand, trade_name, vehicle_type, body_type,
    coalesce(powertrain_class, 'Unknown') AS powertrain_class, fuel_combination,
    first_admission_date, first_nl_registration_date, current_registration_date,
    year(first_nl_registration_date)::INT AS nl_registration_year,
    make_date(nl_registration_year, month(first_nl_registration_date), 1) AS nl_registration_month,
    catalogue_price_eur, co2_combined_gkm, net_max_power_kw, electric_range_km, kerb_weight_kg, engine_displacement_cc,
    first_nl_registration_date - first_admission_date > 60 AS is_import, export_indicator = 'JA' AS is_exported,
    apk_expiry_date < DATE '2026-07-01' AS apk_expired, apk_expiry_date,
    2026 - nl_registration_year AS vehicle_age_years, v._extracted_at
FROM known v
ASOF LEFT JOIN fuel_per_extract f ON f.licence_plate = v.licence_plate AND known_at >= f._extracted_at
ASOF LEFT JOIN bodies b ON b.licence_plate = v.licence_plate AND known_at >= b._extracted_at
WHERE first_nl_registration_date IS NOT NULL
