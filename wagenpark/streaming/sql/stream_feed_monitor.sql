-- uses: readable_records
SELECT s.dataset, to_timestamp(3600 * floor(epoch(s.published_at) / 3600)) AS hour_start, count(*) AS records,
    count(*) - count(fields) AS unreadable, count(fields) - count(nullif(kenteken, '')) AS missing_plate,
    max(s.published_at) AS last_published_at
FROM source_records s LEFT JOIN readable_records USING (record_id)
GROUP BY ALL
