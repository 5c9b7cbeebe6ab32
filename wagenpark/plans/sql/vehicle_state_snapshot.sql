-- uses: state_steps
SELECT licence_plate, current_registration_date, apk_expiry_date, insured_indicator, export_indicator, brand,
    _extracted_at AS valid_from,
    lead(_extracted_at) OVER (PARTITION BY licence_plate ORDER BY _extracted_at) AS valid_to,
    md5(licence_plate || '-' || epoch_us(_extracted_at)) AS version_id
FROM state_steps
WHERE state IS DISTINCT FROM state_before
QUALIFY state IS NOT NULL
