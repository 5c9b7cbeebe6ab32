WITH plates AS (
    SELECT kenteken FROM raw_vehicles UNION SELECT kenteken FROM raw_fuel UNION SELECT kenteken FROM raw_body
), spellings AS (
    SELECT kenteken, upper(nullif(trim(kenteken, ' ' || chr(160)), '')) AS canonical_plate FROM plates
)
SELECT kenteken, canonical_plate,
    kenteken IN (SELECT kenteken FROM raw_vehicles WHERE kenteken IS NOT NULL) AS in_vehicles,
    kenteken IN (SELECT kenteken FROM raw_fuel WHERE kenteken IS NOT NULL) AS in_fuel,
    kenteken IN (SELECT kenteken FROM raw_body WHERE kenteken IS NOT NULL) AS in_body,
    canonical_plate IN (SELECT kenteken FROM raw_vehicles WHERE kenteken IS NOT NULL) AS canonical_in_vehicles
FROM spellings
WHERE kenteken <> canonical_plate
