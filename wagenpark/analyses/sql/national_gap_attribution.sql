-- uses: reported, vehicle_state_snapshot
WITH new_cars AS (
    SELECT registration_year, 100 * (powertrain_class = 'BEV')::INT AS bev,
        licence_plate NOT IN (SELECT licence_plate FROM vehicle_state_snapshot WHERE valid_to IS NULL) AS exited,
        licence_plate IN (
            SELECT kenteken FROM raw_vehicles LEFT JOIN extract_runs ON _extracted_at = extracted_at
            WHERE kenteken IS NOT NULL
                AND (is_full IS NOT TRUE OR _extracted_at = (SELECT min(_extracted_at) FROM raw_vehicles))
        ) AS within_cap
    FROM reported
    WHERE NOT is_import
), shares AS (
    SELECT registration_year, count(*) AS vehicles, count(*) FILTER (exited) AS exited_vehicles,
        count(*) FILTER (NOT within_cap) AS beyond_cap_vehicles,
        avg(bev) FILTER (within_cap AND NOT exited) AS observed_bev_pct, avg(bev) AS restored_bev_pct,
        avg(bev) FILTER (within_cap) - avg(bev) FILTER (NOT exited) AS lead_of_exits
    FROM new_cars
    GROUP BY registration_year
)
SELECT shares.* EXCLUDE (lead_of_exits), published_bev_pct::DOUBLE AS published_bev_pct,
    published_bev_pct - observed_bev_pct AS gap_pp,
    (restored_bev_pct - observed_bev_pct + lead_of_exits) / 2 AS exit_effect_pp,
    (restored_bev_pct - observed_bev_pct - lead_of_exits) / 2 AS cap_effect_pp,
    published_bev_pct - restored_bev_pct AS unexplained_pp
FROM shares LEFT JOIN national_figures USING (registration_year)
