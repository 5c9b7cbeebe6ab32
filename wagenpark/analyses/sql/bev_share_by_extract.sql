-- uses: fact_per_extract
SELECT known_at, nl_registration_year AS registration_year, count(*) AS vehicles,
    count(*) FILTER (powertrain_class = 'BEV') AS bev_vehicles, 100 * bev_vehicles / vehicles AS bev_share_pct
FROM fact_per_extract
WHERE nl_registration_year BETWEEN 2010 AND 2026
GROUP BY known_at, nl_registration_year
