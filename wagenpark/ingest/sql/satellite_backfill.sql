-- uses: readable_records
SELECT record_id, dataset, kenteken,
    fields ->> if(dataset = 'fuel', 'brandstof_volgnummer', 'carrosserie_volgnummer') AS sequence_text,
    TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _extracted_at
FROM readable_records r
WHERE kenteken IN (SELECT kenteken FROM raw_vehicles WHERE kenteken <> '') AND (
    (dataset = 'fuel' AND NOT EXISTS (FROM raw_fuel WHERE kenteken = r.kenteken))
    OR (dataset = 'body' AND NOT EXISTS (FROM raw_body WHERE kenteken = r.kenteken))
)
