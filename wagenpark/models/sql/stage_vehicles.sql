-- uses: vehicles_per_extract
SELECT * FROM vehicles_per_extract QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY licence_plate)
