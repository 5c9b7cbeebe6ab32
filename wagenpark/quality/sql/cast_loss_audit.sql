-- Each table gets one row without a row_id, which is not counted, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'raw_vehicles' AS source_table, row_id, column_name, text
    FROM (FROM raw_vehicles UNION BY NAME SELECT NULL::BIGINT AS row_id)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('datum|prijs|massa|zitplaatsen|cilinder')))
    UNION ALL
    SELECT 'raw_fuel', row_id, column_name, text
    FROM (FROM raw_fuel UNION BY NAME SELECT NULL::BIGINT AS row_id)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('volgnummer|co2|vermogen|actieradius|snelheid')))
    UNION ALL
    SELECT 'raw_body', row_id, 'carrosserie_volgnummer', carrosserie_volgnummer
    FROM (FROM raw_body UNION BY NAME SELECT NULL::BIGINT AS row_id)
), judged AS (
    SELECT *, trim(text, ' ' || chr(160)) AS bare,
        regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS digits,
        CASE
            WHEN column_name LIKE '%datum%'
                THEN bare SIMILAR TO '\d{8}' AND bare >= '0001' AND try_strptime(bare, '%Y%m%d') IS NOT NULL
            WHEN column_name LIKE '%prijs' THEN try_cast(digits AS DECIMAL(12, 2)) IS NOT NULL
            WHEN column_name SIMILAR TO '.*(vermogen|snelheid)' THEN try_cast(digits AS DECIMAL(10, 2)) IS NOT NULL
            ELSE try_cast(digits AS INT) IS NOT NULL
        END AS readable
    FROM cells
)
SELECT source_table, column_name, count(row_id) AS row_count, count(row_id) - count(text) AS missing,
    count(*) FILTER (bare = '') AS blank, count(*) FILTER (readable) AS parsed,
    count(*) FILTER (bare <> '' AND NOT readable) AS lost
FROM judged
GROUP BY ALL
