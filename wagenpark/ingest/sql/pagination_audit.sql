-- uses: usable_pages, read_source_pages
WITH links AS (
    SELECT page_id,
        page_offset = coalesce(lag(page_offset + len(elements)) OVER pages, 0)
            AND (len(elements) < page_limit) = (lead(page_offset) OVER pages IS NULL) AS fits
    FROM usable_pages
    WHERE is_kept
    WINDOW pages AS (PARTITION BY request_id ORDER BY page_offset)
)
SELECT p.request_id, count(*) AS responses, count(*) - count(is_kept) AS unusable_responses, count(fits) AS pages_kept,
    (SELECT count(*) FROM read_source_pages WHERE request_id = p.request_id) AS records,
    (SELECT count(DISTINCT kenteken) FROM read_source_pages WHERE request_id = p.request_id) AS distinct_plates,
    coalesce(bool_and(fits), false) AS complete
FROM source_pages p LEFT JOIN usable_pages USING (page_id) LEFT JOIN links USING (page_id)
GROUP BY p.request_id
