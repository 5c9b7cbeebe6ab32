-- The vehicle row that counts for each plate in each extract.
-- uses: typed_vehicles
SELECT * EXCLUDE (row_id) FROM typed_vehicles
WHERE licence_plate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY licence_plate, _extracted_at ORDER BY row_id DESC) = 1
