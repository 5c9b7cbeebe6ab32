-- uses: stage_vehicles
WITH counted AS (
    SELECT year(first_nl_registration_date)::INT AS registration_year, count(*) AS vehicles
    FROM stage_vehicles WHERE first_nl_registration_date IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * vehicles / (SELECT sum(vehicles) FROM counted) AS share_pct,
    vehicles / (SELECT median(vehicles::DOUBLE) FROM counted) AS ratio_to_median,
    vehicles / (SELECT avg(vehicles) FROM counted WHERE abs(registration_year - y.registration_year) = 1)
        AS ratio_to_neighbours
FROM counted y
