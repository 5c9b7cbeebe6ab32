-- uses: vehicle_state_snapshot
SELECT * EXCLUDE (valid_to, version_id)
FROM (VALUES (TIMESTAMPTZ '2026-04-01 00:00:00+00'), (TIMESTAMPTZ '2026-07-01 00:00:00+00')) moments(as_of)
JOIN vehicle_state_snapshot ON valid_from <= as_of AND coalesce(valid_to > as_of, true)
