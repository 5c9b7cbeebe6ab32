-- The body entries that count in each extract, typed.
SELECT DISTINCT row_id, kenteken AS licence_plate,
    try_cast(regexp_extract(carrosserie_volgnummer, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
        AS INT) AS body_sequence,
    nullif(trim(type_carrosserie_europese_omschrijving, ' ' || chr(160)), '') AS body_type,
    nullif(trim(carrosserietype, ' ' || chr(160)), '') AS body_type_code, _extracted_at
FROM raw_body
WHERE row_id IN (
    SELECT max(row_id) FROM raw_body WHERE kenteken IS NOT NULL GROUP BY kenteken, _extracted_at, carrosserie_volgnummer
)
