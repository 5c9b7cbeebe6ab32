-- Each build stores its rows above the mark that the builds before it left; a plate's last stored row remains.
-- uses: fact_per_extract
WITH marks AS (
    SELECT known_at,
        max(max(_extracted_at)) OVER (ORDER BY known_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM fact_per_extract GROUP BY known_at
)
SELECT * EXCLUDE (known_at, mark)
FROM fact_per_extract JOIN marks USING (known_at)
WHERE _extracted_at > greatest(mark, TIMESTAMPTZ '1900-01-01 00:00:00+00')
QUALIFY known_at = max(known_at) OVER (PARTITION BY vehicle_sk)
