-- Each plate's state in every extract that says something about it; it is null where a full extract lacks the plate.
-- uses: vehicles_per_extract
WITH absences AS (
    SELECT licence_plate, extracted_at AS _extracted_at
    FROM (SELECT licence_plate, min(_extracted_at) AS first_seen FROM vehicles_per_extract GROUP BY ALL)
    JOIN extract_runs ON extracted_at > first_seen
    WHERE is_full AND extracted_at IN (SELECT _extracted_at FROM raw_vehicles)
    EXCEPT SELECT licence_plate, _extracted_at FROM vehicles_per_extract
), steps AS (
    SELECT *,
        to_json(row(current_registration_date, apk_expiry_date, insured_indicator, export_indicator))::VARCHAR AS state
    FROM vehicles_per_extract
    UNION ALL BY NAME
    SELECT * FROM absences
)
SELECT *, lag(state) OVER timeline AS state_before, row_number() OVER timeline = 1 AS is_first
FROM steps
WINDOW timeline AS (PARTITION BY licence_plate ORDER BY _extracted_at)
