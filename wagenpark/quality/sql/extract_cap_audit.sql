WITH runs AS (
    SELECT extracted_at, is_full, row_cap, extracted_at IN (SELECT extracted_at FROM extract_caps) AS is_listed,
        (SELECT count(DISTINCT row_id) FROM raw_vehicles WHERE _extracted_at = extracted_at) AS vehicle_rows
    FROM extract_runs LEFT JOIN extract_caps USING (extracted_at)
)
SELECT extracted_at AS _extracted_at, is_full, row_cap, vehicle_rows,
    CASE WHEN is_listed THEN coalesce(vehicle_rows >= row_cap, false) END AS reached_cap
FROM runs
