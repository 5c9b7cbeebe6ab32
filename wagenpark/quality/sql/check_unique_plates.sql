SELECT _extracted_at, kenteken, sum(copies)::BIGINT AS row_count, sum(row_ids)::BIGINT AS distinct_row_ids,
    count(*) > 1 AS conflicting
FROM (SELECT * EXCLUDE (row_id), count(*) AS copies, count(DISTINCT row_id) AS row_ids FROM raw_vehicles GROUP BY ALL)
WHERE kenteken IS NOT NULL
GROUP BY _extracted_at, kenteken
HAVING sum(copies) > 1
