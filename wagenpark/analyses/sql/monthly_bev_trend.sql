-- uses: registration_fact
WITH months AS (
    SELECT first_day::DATE AS registration_month, count(vehicle_sk) AS vehicles,
        count(*) FILTER (powertrain_class = 'BEV') AS bev_vehicles
    FROM generate_series(DATE '2010-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) calendar(first_day)
    LEFT JOIN registration_fact ON nl_registration_month = first_day
    GROUP BY ALL
)
SELECT *, 100 * bev_vehicles / nullif(vehicles, 0) AS bev_share_pct,
    (SELECT 100 * sum(bev_vehicles) / nullif(sum(vehicles), 0) FROM months
        WHERE date_diff('month', registration_month, m.registration_month) BETWEEN 0 AND 11) AS trailing_share_pct,
    (SELECT sum(bev_vehicles)::BIGINT FROM months WHERE registration_month <= m.registration_month) AS cumulative_bev
FROM months m
