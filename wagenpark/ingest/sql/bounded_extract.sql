-- uses: vehicles_in_scope
SELECT record_id, kenteken, row_number() OVER (ORDER BY record_id) - 1 AS record_position,
    record_position - record_position % 5000 AS page_offset
FROM vehicles_in_scope
QUALIFY record_position < 300000
