-- uses: registration_fact, registration_fact_incremental
WITH compared AS (
    SELECT licence_plate, to_json(s) AS kept, if(f.vehicle_sk IS NULL, NULL, to_json(f)) AS fresh
    FROM registration_fact_incremental s LEFT JOIN registration_fact f USING (licence_plate)
)
SELECT licence_plate, if(fresh IS NULL, 'obsolete', 'stale') AS finding,
    array_to_string(
        list_sort(list_filter(json_keys(fresh), lambda c: (kept ->> c) IS DISTINCT FROM (fresh ->> c))), ','
    ) AS stale_columns,
    kept ->> 'powertrain_class' AS stored_class, fresh ->> 'powertrain_class' AS fresh_class
FROM compared
WHERE kept::VARCHAR IS DISTINCT FROM fresh::VARCHAR
