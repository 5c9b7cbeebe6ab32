SELECT coalesce(_extracted_at, extracted_at) AS _extracted_at, is_full, count(row_id) AS row_count,
    count(DISTINCT row_id) AS distinct_row_ids, count(row_id) - count(kenteken) AS null_plates,
    count(DISTINCT kenteken) AS distinct_plates, row_count = distinct_plates AS intact
FROM raw_vehicles FULL JOIN extract_runs ON _extracted_at = extracted_at
GROUP BY 1, 2
