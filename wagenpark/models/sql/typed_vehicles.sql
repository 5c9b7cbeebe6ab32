-- Every raw vehicle row, typed, with or without a plate.
WITH checked AS (
    SELECT row_id, kenteken, _extracted_at,
        nullif(trim(COLUMNS('voertuigsoort|merk|handelsbenaming|inrichting|kleur|export|wam'), ' ' || chr(160)), ''),
        CASE WHEN regexp_full_match(trim(COLUMNS('datum'), ' ' || chr(160)), '[0-9]{8}')
                AND trim(COLUMNS('datum'), ' ' || chr(160)) >= '0001'
            THEN try_strptime(trim(COLUMNS('datum'), ' ' || chr(160)), '%Y%m%d')::DATE END,
        regexp_extract(COLUMNS('prijs|massa|zitplaatsen|cilinder'),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
    FROM raw_vehicles
)
SELECT row_id, kenteken AS licence_plate, voertuigsoort AS vehicle_type, upper(merk) AS brand,
    handelsbenaming AS trade_name, lower(inrichting) AS body_configuration, upper(eerste_kleur) AS primary_colour,
    datum_eerste_toelating AS first_admission_date,
    datum_eerste_tenaamstelling_in_nederland AS first_nl_registration_date,
    datum_tenaamstelling AS current_registration_date, vervaldatum_apk AS apk_expiry_date,
    try_cast(catalogusprijs AS DECIMAL(12, 2)) AS catalogue_price_eur,
    try_cast(massa_ledig_voertuig AS INT) AS kerb_weight_kg,
    try_cast(aantal_zitplaatsen AS INT) AS seat_count,
    try_cast(aantal_cilinders AS INT) AS cylinder_count,
    try_cast(cilinderinhoud AS INT) AS engine_displacement_cc,
    upper(export_indicator) AS export_indicator, upper(wam_verzekerd) AS insured_indicator, _extracted_at
FROM checked
