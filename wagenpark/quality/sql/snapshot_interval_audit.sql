-- uses: vehicle_state_snapshot
SELECT v.licence_plate, count(*) AS versions, count(*) - count(v.valid_to) AS open_versions,
    count(*) FILTER (v.valid_to = later.valid_from) AS seamless_pairs,
    count(*) FILTER (v.valid_to < later.valid_from) AS gap_pairs,
    count(later.valid_from) FILTER (v.valid_to IS NULL OR v.valid_to > later.valid_from) AS overlap_pairs,
    overlap_pairs = 0 AND open_versions <= 1 AND bool_and(coalesce(v.valid_to > v.valid_from, true)) AS sound
FROM vehicle_state_snapshot v
ASOF LEFT JOIN vehicle_state_snapshot later ON v.licence_plate = later.licence_plate AND v.valid_from < later.valid_from
GROUP BY v.licence_plate
