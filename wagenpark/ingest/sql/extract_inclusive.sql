-- A car has landed already if a raw row equals it in all declared fields.
-- uses: vehicles_in_scope, read_source_vehicles
WITH mark AS (
    SELECT nullif(max(datum_tenaamstelling), '') FROM raw_vehicles
), delivered AS (
    SELECT record_id, [*COLUMNS(* EXCLUDE (record_id))] AS content FROM read_source_vehicles
), landed AS (
    SELECT [*COLUMNS(* EXCLUDE (row_id, aantal_deuren, taxi_indicator, _extracted_at))] AS content FROM raw_vehicles
), newer AS (
    SELECT * FROM vehicles_in_scope
    WHERE ((FROM mark) IS NULL OR registered >= (FROM mark))
        AND record_id IN (SELECT record_id FROM delivered ANTI JOIN landed USING (content))
)
SELECT record_id, dataset, kenteken, len(held)::INT AS field_count, (FROM mark) AS watermark,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _extracted_at
FROM readable_records
WHERE record_id IN (SELECT record_id FROM newer)
    OR (dataset IN ('fuel', 'body') AND kenteken IN (SELECT kenteken FROM newer WHERE kenteken <> ''))
