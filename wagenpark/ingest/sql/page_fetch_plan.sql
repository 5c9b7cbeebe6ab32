-- uses: usable_pages
WITH outcomes AS (
    SELECT p.* EXCLUDE (response), len(elements) AS records
    FROM source_pages p LEFT JOIN usable_pages USING (page_id)
    QUALIFY row_number() OVER (PARTITION BY p.request_id, p.page_offset ORDER BY records IS NULL, page_id DESC) = 1
), failed AS (
    SELECT *, CASE WHEN http_status NOT IN (200, 429) AND http_status < 500 THEN 'refused'
        WHEN attempt >= 5 THEN 'give_up' ELSE 'retry' END AS action
    FROM outcomes WHERE records IS NULL
), implied AS (
    SELECT * REPLACE (0 AS page_offset) FROM outcomes
    UNION ALL
    SELECT * REPLACE (page_offset + records AS page_offset) FROM outcomes WHERE records >= page_limit
)
SELECT request_id, dataset, page_offset::BIGINT AS page_offset, page_limit, attempt AS attempts,
    http_status AS last_status, action,
    if(action = 'retry', fetched_at + to_seconds(least(2 ** attempt, 60)), NULL) AS not_before
FROM failed
UNION ALL
SELECT request_id, dataset, page_offset, page_limit, 0, NULL, 'fetch', NULL
FROM implied ANTI JOIN source_pages USING (request_id, page_offset)
QUALIFY row_number() OVER (PARTITION BY request_id, page_offset ORDER BY page_id DESC) = 1
