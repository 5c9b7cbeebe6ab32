WITH arrivals AS (
    SELECT kenteken, min(_extracted_at) AS arrived_at FROM raw_vehicles WHERE kenteken IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT arrived_at, 'fuel' AS dataset,
        (SELECT min(_extracted_at) FROM raw_fuel WHERE raw_fuel.kenteken = arrivals.kenteken) AS followed_at
    FROM arrivals
    UNION ALL
    SELECT arrived_at, 'body', (SELECT min(_extracted_at) FROM raw_body WHERE raw_body.kenteken = arrivals.kenteken)
    FROM arrivals
)
SELECT arrived_at AS _extracted_at, dataset, count(*) AS new_plates,
    count(*) FILTER (followed_at <= arrived_at) AS on_time,
    count(*) FILTER (followed_at > arrived_at) AS late,
    count(*) FILTER (followed_at IS NULL) AS never,
    max((epoch_us(followed_at) - epoch_us(arrived_at)) / 3600e6) FILTER (followed_at > arrived_at) AS max_delay_hours
FROM followed
GROUP BY ALL
