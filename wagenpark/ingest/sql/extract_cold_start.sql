-- uses: vehicles_in_scope
SELECT record_id, dataset, kenteken, len(held)::INT AS field_count,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _extracted_at
FROM readable_records
WHERE record_id IN (SELECT record_id FROM vehicles_in_scope)
    OR (dataset IN ('fuel', 'body') AND kenteken IN (SELECT kenteken FROM vehicles_in_scope WHERE kenteken <> ''))
