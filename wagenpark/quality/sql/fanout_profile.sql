-- uses: staged_rows_per_plate
WITH totals AS (
    SELECT dataset, count(*) AS all_plates, 100 * count(*) FILTER (rows_per_plate > 1) / all_plates AS multi_row_pct,
        100 * (sum(rows_per_plate) - all_plates) / all_plates AS extra_row_pct
    FROM staged_rows_per_plate
    GROUP BY dataset
)
SELECT dataset, rows_per_plate, count(*) AS plates, 100 * count(*) / any_value(all_plates) AS plate_share_pct,
    multi_row_pct, extra_row_pct
FROM staged_rows_per_plate NATURAL JOIN totals
GROUP BY ALL
