-- uses: usable_pages
SELECT page_id, request_id, dataset, page_offset + place AS record_position, element ->> 'kenteken' AS kenteken,
    len(list_filter(list_distinct(json_keys(element)), lambda name: (element ->> name) IS NOT NULL))::INT AS field_count
FROM (SELECT *, unnest(elements) AS element, unnest(range(len(elements))) AS place FROM usable_pages WHERE is_kept)
