SELECT DISTINCT ON (kenteken, brandstof_volgnummer) *
FROM raw_fuel f
WHERE _extracted_at = (SELECT max(_extracted_at) FROM raw_fuel WHERE kenteken = f.kenteken)
ORDER BY kenteken, brandstof_volgnummer, row_id DESC
