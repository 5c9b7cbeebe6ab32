WITH steps AS (
    SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_at
    FROM extract_runs
    WHERE is_full AND extracted_at IN (SELECT _extracted_at FROM raw_vehicles)
    QUALIFY previous_at IS NOT NULL
), contents AS (
    SELECT _extracted_at AS stamp, kenteken, arg_max(to_json(r), row_id) AS content
    FROM raw_vehicles r WHERE kenteken IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT extracted_at, previous_at, kenteken, earlier, later,
        list_filter(json_keys(later),
            lambda c: c NOT IN ('row_id', '_extracted_at') AND (earlier ->> c) IS DISTINCT FROM (later ->> c)
        ) AS differing
    FROM (SELECT steps.*, kenteken, content AS earlier FROM steps JOIN contents ON stamp = previous_at)
    FULL JOIN (SELECT steps.*, kenteken, content AS later FROM steps JOIN contents ON stamp = extracted_at)
        USING (extracted_at, previous_at, kenteken)
)
SELECT extracted_at AS _extracted_at, previous_at, kenteken,
    if(earlier IS NULL, 'added', if(later IS NULL, 'removed', 'changed')) AS change_type,
    if(change_type = 'changed', array_to_string(list_sort(differing), ','), NULL) AS changed_columns
FROM compared
WHERE later IS NULL OR len(differing) > 0
