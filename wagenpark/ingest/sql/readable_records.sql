-- The records whose payload is one JSON object, with the names of the fields that it holds.
WITH objects AS (
    SELECT record_id, dataset, published_at, if(json_valid(payload), payload, NULL) AS fields FROM source_records
)
SELECT *, fields ->> 'kenteken' AS kenteken,
    list_filter(list_distinct(json_keys(fields)), lambda name: (fields ->> name) IS NOT NULL) AS held
FROM objects
WHERE json_type(fields) = 'OBJECT'
