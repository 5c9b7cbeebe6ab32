-- uses: state_steps
WITH openings AS (
    SELECT * FROM state_steps WHERE state IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY licence_plate ORDER BY _extracted_at)
)
SELECT licence_plate, current_registration_date, apk_expiry_date, insured_indicator, export_indicator, brand,
    _extracted_at AS valid_from,
    lead(_extracted_at) OVER (PARTITION BY licence_plate ORDER BY _extracted_at) AS valid_to
FROM openings
