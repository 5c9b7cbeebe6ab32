-- The responses that are a whole array of objects; per request and offset the last one is kept.
WITH arrays AS (
    SELECT *, if(json_valid(response), response, NULL) AS body FROM source_pages WHERE http_status = 200
), pages AS (
    SELECT * EXCLUDE (response, body), json_extract(body, '$[*]') AS elements
    FROM arrays WHERE json_type(body) = 'ARRAY'
)
SELECT *, page_id = max(page_id) OVER (PARTITION BY request_id, page_offset) AS is_kept
FROM pages
WHERE len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')) = len(elements)
