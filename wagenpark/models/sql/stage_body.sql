-- uses: body_entries
SELECT * FROM body_entries QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY licence_plate)
