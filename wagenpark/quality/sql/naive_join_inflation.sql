-- uses: powertrain_classes, stage_fuel
WITH counted AS (
    SELECT powertrain_class, count(DISTINCT licence_plate) AS vehicles, count(row_id) AS joined_rows,
        count(*) - count(row_id) AS dropped_vehicles
    FROM powertrain_classes NATURAL LEFT JOIN stage_fuel
    GROUP BY powertrain_class
)
SELECT *, 100 * vehicles / sum(vehicles) OVER () AS true_share_pct,
    100 * joined_rows / nullif(sum(joined_rows) OVER (), 0) AS naive_share_pct
FROM counted
