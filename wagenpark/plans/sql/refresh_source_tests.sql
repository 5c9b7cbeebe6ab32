-- uses: extract_incremental
WITH plates AS (
    SELECT kenteken, count(*) AS n FROM extract_incremental WHERE dataset = 'vehicles' GROUP BY kenteken
), results AS (
    SELECT 'not_null' AS test, sum(n) AS failures, sum(n) AS failing_rows FROM plates WHERE kenteken IS NULL
    UNION ALL
    SELECT 'unique', count(*), sum(n) FROM plates WHERE kenteken IS NOT NULL AND n > 1
)
SELECT 'raw_vehicles' AS model, test, 'kenteken' AS subject, 'error' AS severity,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM plates) AS rows_tested,
    coalesce(failures, 0)::BIGINT AS failures, coalesce(failing_rows, 0)::BIGINT AS failing_rows,
    if(failures > 0, 'error', 'pass') AS status, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _extracted_at
FROM results
