WITH plates AS (
    SELECT _extracted_at,
        NOT EXISTS (FROM raw_fuel f WHERE f.kenteken = v.kenteken AND f._extracted_at <= v._extracted_at) AS no_fuel,
        NOT EXISTS (FROM raw_body b WHERE b.kenteken = v.kenteken AND b._extracted_at <= v._extracted_at) AS no_body
    FROM (SELECT DISTINCT _extracted_at, kenteken FROM raw_vehicles WHERE kenteken IS NOT NULL) v
), fuelled AS (
    SELECT _extracted_at, count(*) > 1 AS several
    FROM raw_fuel WHERE kenteken IS NOT NULL GROUP BY _extracted_at, kenteken
), extracts AS (
    SELECT _extracted_at AS stamp FROM raw_vehicles
    UNION SELECT _extracted_at FROM raw_fuel
    UNION SELECT _extracted_at FROM raw_body
)
SELECT stamp AS _extracted_at,
    (SELECT count(*) FROM raw_vehicles WHERE _extracted_at = stamp) AS vehicle_rows,
    (SELECT count(*) FROM raw_fuel WHERE _extracted_at = stamp) AS fuel_rows,
    (SELECT count(*) FROM raw_body WHERE _extracted_at = stamp) AS body_rows,
    (SELECT count(*) FROM plates WHERE _extracted_at = stamp) AS plates,
    (SELECT 100 * avg(several::INT) FROM fuelled WHERE _extracted_at = stamp) AS multi_fuel_pct,
    (SELECT 100 * avg(no_fuel::INT) FROM plates WHERE _extracted_at = stamp) AS fuel_gap_pct,
    (SELECT 100 * avg(no_body::INT) FROM plates WHERE _extracted_at = stamp) AS body_gap_pct
FROM extracts
