-- How many staged fuel and body rows each plate has.
-- uses: stage_fuel, stage_body
SELECT 'fuel' AS dataset, licence_plate, count(*) AS rows_per_plate FROM stage_fuel GROUP BY ALL
UNION ALL SELECT 'body', licence_plate, count(*) FROM stage_body GROUP BY ALL
