-- uses: reported, vehicle_state_snapshot
WITH counted AS (
    SELECT registration_year, powertrain_class, count(*) AS vehicles, count(*) - count(valid_from) AS exited
    FROM reported r LEFT JOIN vehicle_state_snapshot s ON s.licence_plate = r.licence_plate AND valid_to IS NULL
    GROUP BY ALL
)
SELECT *, 100 * exited / vehicles AS exit_pct, 100 * vehicles / sum(vehicles) OVER same_year AS share_all_pct,
    100 * (vehicles - exited) / nullif(sum(vehicles - exited) OVER same_year, 0) AS share_remaining_pct
FROM counted
WINDOW same_year AS (PARTITION BY registration_year)
