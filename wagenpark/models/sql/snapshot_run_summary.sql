-- uses: state_steps, vehicle_state_snapshot
SELECT runs._extracted_at,
    count(*) FILTER (is_first) AS new_plates,
    count(state) FILTER (NOT is_first AND state_before IS NULL) AS returned_plates,
    count(*) FILTER (state <> state_before) AS changed_plates,
    count(*) FILTER (state = state_before) AS unchanged_plates,
    count(state_before) FILTER (state IS NULL) AS removed_plates,
    (SELECT count(*) FROM vehicle_state_snapshot
        WHERE valid_from <= runs._extracted_at AND coalesce(valid_to > runs._extracted_at, true)) AS open_versions
FROM (SELECT DISTINCT _extracted_at FROM raw_vehicles) runs
LEFT JOIN state_steps USING (_extracted_at)
GROUP BY runs._extracted_at
