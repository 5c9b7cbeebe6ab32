-- uses: staged_rows_per_plate, stage_vehicles
WITH counted AS (
    SELECT dataset, (SELECT count(*) FROM stage_vehicles) AS vehicles, count(v.licence_plate) AS covered,
        count(rows_per_plate) - covered AS orphan_plates,
        coalesce(sum(rows_per_plate) FILTER (v.licence_plate IS NULL), 0)::BIGINT AS orphan_rows
    FROM (VALUES ('fuel'), ('body')) datasets(dataset)
    LEFT JOIN staged_rows_per_plate s USING (dataset)
    LEFT JOIN stage_vehicles v ON v.licence_plate = s.licence_plate
    GROUP BY dataset
)
SELECT dataset, vehicles, vehicles - covered AS uncovered, 100 * uncovered / nullif(vehicles, 0) AS gap_pct,
    orphan_plates, orphan_rows
FROM counted
