-- uses: vehicle_enriched
WITH profiled AS (
    SELECT * EXCLUDE (_extracted_at) FROM vehicle_enriched
), summaries AS (
    SELECT {
        'row_count': count(*), 'filled': count(COLUMNS(*)),
        'lowest': min(COLUMNS(*))::VARCHAR, 'highest': max(COLUMNS(*))::VARCHAR
    } AS '\0'
    FROM profiled
)
SELECT column_name, summary.*, 100 * summary.filled / nullif(summary.row_count, 0) AS fill_pct
FROM (UNPIVOT summaries ON COLUMNS(*) INTO NAME column_name VALUE summary)
