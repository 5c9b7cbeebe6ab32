-- uses: readable_records
WITH landed AS (
    SELECT 'vehicles' AS dataset, column_name AS field FROM (DESCRIBE raw_vehicles)
    UNION ALL SELECT 'fuel', column_name FROM (DESCRIBE raw_fuel)
    UNION ALL SELECT 'body', column_name FROM (DESCRIBE raw_body)
), declared AS (
    SELECT * FROM landed WHERE field NOT IN ('row_id', '_extracted_at')
), daily AS (
    SELECT *, floor(epoch(published_at) / 86400) AS utc_day
    FROM readable_records WHERE dataset IN ('vehicles', 'fuel', 'body')
), delivered AS (
    SELECT dataset, field, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
        count(DISTINCT utc_day) AS present
    FROM (SELECT *, unnest(held) AS field FROM daily)
    GROUP BY ALL
), listed AS (
    SELECT dataset, field,
        if(present IS NULL, 'missing', if(declared.field IS NULL, 'undeclared', 'declared')) AS status,
        first_published_at, last_published_at, coalesce(present, 0) AS days_present
    FROM declared FULL JOIN delivered USING (dataset, field)
)
SELECT *, (SELECT count(DISTINCT utc_day) FROM daily WHERE dataset = listed.dataset) - days_present AS days_absent
FROM listed
