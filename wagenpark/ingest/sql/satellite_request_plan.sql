WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY _extracted_at ORDER BY kenteken) - 1) // 400 AS batch_number
    FROM (SELECT DISTINCT _extracted_at, kenteken FROM raw_vehicles WHERE kenteken <> '')
)
SELECT _extracted_at, batch_number, count(*)::INT AS plate_count, list(kenteken ORDER BY kenteken) AS plates
FROM numbered
GROUP BY _extracted_at, batch_number
