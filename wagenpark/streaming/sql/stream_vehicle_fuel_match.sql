-- uses: readable_records
WITH fuels AS (
    SELECT *, nullif(trim(fields ->> 'brandstof_omschrijving', ' ' || chr(160)), '') AS fuel
    FROM readable_records WHERE dataset = 'fuel' AND kenteken <> ''
)
SELECT v.record_id AS vehicle_record_id, f.record_id AS fuel_record_id, kenteken AS licence_plate,
    upper(fuel[1]) || lower(fuel[2:]) AS fuel_type, v.published_at AS vehicle_published_at,
    f.published_at AS fuel_published_at
FROM readable_records v JOIN fuels f USING (kenteken)
WHERE v.dataset = 'vehicles' AND abs(epoch_us(v.published_at) - epoch_us(f.published_at)) <= 48 * 3600e6
