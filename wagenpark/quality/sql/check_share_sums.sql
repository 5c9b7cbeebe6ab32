-- uses: electrification_mart
SELECT registration_year, count(*) AS classes, sum(vehicles)::BIGINT AS vehicles,
    sum(share_of_year_pct::DECIMAL(9, 2))::DOUBLE AS total_share_pct, total_share_pct BETWEEN 99.9 AND 100.1 AS passed
FROM electrification_mart
GROUP BY registration_year
