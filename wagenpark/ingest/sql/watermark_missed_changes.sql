-- uses: extract_incremental, stage_vehicles
WITH published AS (
    SELECT *, upper(nullif(trim(fields ->> 'wam_verzekerd', ' ' || chr(160)), '')) AS insured_indicator,
        upper(nullif(trim(fields ->> 'export_indicator', ' ' || chr(160)), '')) AS export_indicator
    FROM vehicles_in_scope
    WHERE kenteken <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY kenteken)
)
SELECT p.kenteken AS licence_plate, record_id, if(s.licence_plate IS NULL, 'new', 'changed') AS finding,
    CASE
        WHEN registered IS NULL THEN 'no_date'
        WHEN registered = (SELECT max(datum_tenaamstelling) FROM raw_vehicles) THEN 'at_watermark'
        ELSE 'below_watermark'
    END AS cause
FROM published p ANTI JOIN extract_incremental USING (record_id)
LEFT JOIN stage_vehicles s ON p.kenteken = s.licence_plate
WHERE s.licence_plate IS NULL
    OR p.current_registration_date IS DISTINCT FROM s.current_registration_date
    OR p.apk_expiry_date IS DISTINCT FROM s.apk_expiry_date
    OR p.insured_indicator IS DISTINCT FROM s.insured_indicator
    OR p.export_indicator IS DISTINCT FROM s.export_indicator
