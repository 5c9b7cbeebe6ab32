-- The fuel entries that count in each extract, typed.
-- uses: typed_fuel
SELECT DISTINCT * FROM typed_fuel
WHERE row_id IN (SELECT max(row_id) FROM raw_fuel GROUP BY kenteken, _extracted_at, brandstof_volgnummer)
