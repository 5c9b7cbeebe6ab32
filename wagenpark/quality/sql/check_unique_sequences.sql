WITH entries(source_table, _extracted_at, licence_plate, text) AS (
    SELECT 'raw_fuel', _extracted_at, kenteken, brandstof_volgnummer FROM raw_fuel
    UNION ALL SELECT 'raw_body', _extracted_at, kenteken, carrosserie_volgnummer FROM raw_body
)
SELECT * EXCLUDE (text),
    try_cast(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS INT) AS sequence_number,
    count(*) AS row_count
FROM entries
WHERE licence_plate IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
