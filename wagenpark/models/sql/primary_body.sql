-- uses: stage_body
SELECT DISTINCT ON (licence_plate) * EXCLUDE (row_id, _extracted_at)
FROM stage_body
ORDER BY licence_plate, body_sequence NULLS LAST, row_id DESC
