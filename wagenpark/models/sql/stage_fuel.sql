-- uses: fuel_entries
SELECT * FROM fuel_entries e
WHERE _extracted_at = (SELECT max(_extracted_at) FROM raw_fuel WHERE kenteken = e.licence_plate)
