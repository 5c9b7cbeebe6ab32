-- uses: vehicles_in_scope
WITH mark AS (
    SELECT nullif(max(datum_tenaamstelling), '') FROM raw_vehicles
), newer AS (
    SELECT * FROM vehicles_in_scope WHERE (FROM mark) IS NULL OR registered > (FROM mark)
)
SELECT record_id, dataset, kenteken, len(held)::INT AS field_count, (FROM mark) AS watermark,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _extracted_at
FROM readable_records
WHERE record_id IN (SELECT record_id FROM newer)
    OR (dataset IN ('fuel', 'body') AND kenteken IN (SELECT kenteken FROM newer WHERE kenteken <> ''))
