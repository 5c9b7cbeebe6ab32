-- Every raw fuel row that has a plate and a description, typed.
WITH checked AS (
    SELECT row_id, kenteken, _extracted_at,
        nullif(trim(COLUMNS('omschrijving|niveau|klasse'), ' ' || chr(160)), ''),
        try_cast(regexp_extract(COLUMNS('volgnummer|co2|actieradius'),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS INT),
        try_cast(regexp_extract(COLUMNS('vermogen|snelheid'), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
            AS DECIMAL(10, 2))
    FROM raw_fuel
    WHERE COLUMNS('kenteken|brandstof_omschrijving') IS NOT NULL
)
SELECT row_id, kenteken AS licence_plate, brandstof_volgnummer AS fuel_sequence,
    upper(brandstof_omschrijving[1]) || lower(brandstof_omschrijving[2:]) AS fuel_type,
    co2_uitstoot_gecombineerd AS co2_combined_gkm, co2_uitstoot_gewogen AS co2_weighted_gkm,
    nettomaximumvermogen AS net_max_power_kw, actieradius AS range_km,
    actieradius_extern_oplaadbaar AS electric_range_km, opgegeven_maximum_snelheid AS declared_max_speed_kmh,
    emissiecode_omschrijving AS emission_code, uitlaatemissieniveau AS euro_emission_standard,
    klasse_hybride_elektrisch_voertuig AS hybrid_class, _extracted_at
FROM checked
