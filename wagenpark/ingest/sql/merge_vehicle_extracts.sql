SELECT DISTINCT ON (kenteken) * FROM raw_vehicles
WHERE kenteken IS NOT NULL
ORDER BY kenteken, _extracted_at DESC, row_id DESC
