WITH marks AS (
    SELECT _extracted_at,
        (SELECT max(datum_tenaamstelling) FROM raw_vehicles WHERE _extracted_at < e._extracted_at) AS watermark_before,
        (SELECT max(datum_tenaamstelling) FROM raw_vehicles WHERE _extracted_at <= e._extracted_at) AS watermark_after
    FROM (SELECT DISTINCT _extracted_at FROM raw_vehicles) e
)
SELECT marks.*, count(*) AS landed_rows,
    count(registered) FILTER (watermark_before IS NULL OR registered > watermark_before) AS rows_above,
    count(*) FILTER (registered = watermark_before) AS rows_at,
    count(*) FILTER (registered < watermark_before) AS rows_below,
    count(*) - count(registered) AS rows_undated
FROM marks NATURAL JOIN (SELECT DISTINCT row_id, _extracted_at, datum_tenaamstelling AS registered FROM raw_vehicles)
GROUP BY ALL
