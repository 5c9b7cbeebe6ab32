-- uses: vehicle_state_snapshot, powertrain_classes
SELECT month_start, powertrain_class, count(*) AS vehicles, count(*) FILTER (insured_indicator = 'NEE') AS uninsured,
    count(*) FILTER (export_indicator = 'JA') AS exported,
    count(*) FILTER (apk_expiry_date < month_start) AS inspection_expired
FROM (SELECT make_date(2026, unnest(range(2, 8)), 1) AS month_start)
JOIN vehicle_state_snapshot
    ON epoch_us(valid_from) <= epoch_us(month_start) AND coalesce(epoch_us(valid_to) > epoch_us(month_start), true)
JOIN powertrain_classes USING (licence_plate)
GROUP BY ALL
