-- uses: stage_fuel, brand_dimension, vehicle_state_snapshot
-- uses: check_unique_plates, check_accepted_fuels, check_share_sums
WITH key_columns(model, subject) AS (
    VALUES ('stage_vehicles', 'licence_plate'), ('fuel_by_vehicle', 'licence_plate'),
        ('vehicle_enriched', 'licence_plate'), ('registration_fact', 'licence_plate'),
        ('registration_fact', 'vehicle_sk'), ('brand_dimension', 'brand_sk'), ('brand_dimension', 'brand')
), range_columns(model, subject) AS (
    VALUES ('brand_dimension', 'bev_share_pct'), ('electrification_mart', 'share_of_year_pct'),
        ('registration_fact', 'nl_registration_year')
), classified(model) AS (
    VALUES ('fuel_by_vehicle'), ('vehicle_enriched'), ('registration_fact')
), keys(model, subject, value) AS (
    SELECT 'stage_vehicles', 'licence_plate', licence_plate FROM stage_vehicles
    UNION ALL SELECT 'fuel_by_vehicle', 'licence_plate', licence_plate FROM fuel_by_vehicle
    UNION ALL SELECT 'vehicle_enriched', 'licence_plate', licence_plate FROM vehicle_enriched
    UNION ALL SELECT 'registration_fact', 'licence_plate', licence_plate FROM registration_fact
    UNION ALL SELECT 'registration_fact', 'vehicle_sk', vehicle_sk FROM registration_fact
    UNION ALL SELECT 'brand_dimension', 'brand_sk', brand_sk FROM brand_dimension
    UNION ALL SELECT 'brand_dimension', 'brand', brand FROM brand_dimension
), ranges(model, subject, inside) AS (
    SELECT 'brand_dimension', 'bev_share_pct', bev_share_pct BETWEEN 0 AND 100 FROM brand_dimension
    UNION ALL SELECT 'electrification_mart', 'share_of_year_pct', share_of_year_pct BETWEEN 0 AND 100
    FROM electrification_mart
    UNION ALL SELECT 'registration_fact', 'nl_registration_year', nl_registration_year BETWEEN 1900 AND 2100
    FROM registration_fact
), classes(model, value) AS (
    SELECT 'fuel_by_vehicle', powertrain_class FROM fuel_by_vehicle
    UNION SELECT 'vehicle_enriched', powertrain_class FROM vehicle_enriched
    UNION SELECT 'registration_fact', powertrain_class FROM registration_fact
), results(model, test, subject, failures) AS (
    SELECT model, 'unique', subject, count(value) FILTER (copies > 1)
    FROM key_columns NATURAL LEFT JOIN (SELECT *, count(*) AS copies FROM keys GROUP BY ALL) GROUP BY ALL
    UNION ALL SELECT model, 'not_null', subject, count(keys.model) - count(value)
    FROM key_columns NATURAL LEFT JOIN keys GROUP BY ALL
    UNION ALL SELECT model, 'not_null', subject, count(ranges.model) - count(inside)
    FROM range_columns NATURAL LEFT JOIN ranges GROUP BY ALL
    UNION ALL SELECT model, 'accepted_range', subject, count(*) FILTER (NOT inside)
    FROM range_columns NATURAL LEFT JOIN ranges GROUP BY ALL
    UNION ALL SELECT model, 'accepted_values', 'powertrain_class',
        count(*) FILTER (value NOT IN ('BEV', 'Hybrid / PHEV', 'FCEV', 'ICE', 'Unknown'))
    FROM classified NATURAL LEFT JOIN classes GROUP BY ALL
    UNION ALL SELECT 'raw_vehicles', 'unique', 'kenteken', count(*) FROM check_unique_plates
    UNION ALL SELECT 'raw_vehicles', 'not_null', 'kenteken', count(*) - count(kenteken) FROM raw_vehicles
    UNION ALL SELECT 'stage_vehicles', 'not_null', 'first_nl_registration_date',
        count(*) - count(first_nl_registration_date) FROM stage_vehicles
    UNION ALL SELECT 'stage_fuel', 'not_null', 'licence_plate', count(*) - count(licence_plate) FROM stage_fuel
    UNION ALL SELECT 'stage_body', 'not_null', 'licence_plate', count(*) - count(licence_plate) FROM stage_body
    UNION ALL SELECT 'vehicle_state_snapshot', 'not_null', 'licence_plate', count(*) - count(licence_plate)
    FROM vehicle_state_snapshot
    UNION ALL SELECT 'vehicle_state_snapshot', 'not_null', 'valid_from', count(*) - count(valid_from)
    FROM vehicle_state_snapshot
    UNION ALL SELECT 'registration_fact', 'not_null', 'powertrain_class', count(*) - count(powertrain_class)
    FROM registration_fact
    UNION ALL SELECT 'stage_fuel', 'accepted_values', 'fuel_type', count(*) FROM check_accepted_fuels
    UNION ALL SELECT 'brand_dimension', 'accepted_values', 'brand_tier',
        count(DISTINCT brand_tier) FILTER (brand_tier NOT IN ('volume', 'mainstream', 'niche', 'marginal'))
    FROM brand_dimension
    UNION ALL SELECT 'stage_fuel', 'unique_combination', 'licence_plate+fuel_sequence', count(*)
    FROM (SELECT 1 FROM stage_fuel GROUP BY licence_plate, fuel_sequence HAVING count(*) > 1)
    UNION ALL SELECT 'electrification_mart', 'unique_combination', 'registration_year+powertrain_class', count(*)
    FROM (SELECT 1 FROM electrification_mart GROUP BY registration_year, powertrain_class HAVING count(*) > 1)
    UNION ALL SELECT 'electrification_mart', 'share_sum', 'share_of_year_pct', count(*) FILTER (NOT passed)
    FROM check_share_sums
)
SELECT model, test, subject, if(subject IN ('first_nl_registration_date', 'fuel_type'), 'warn', 'error') AS severity,
    failures, if(failures = 0, 'pass', severity) AS status
FROM results
