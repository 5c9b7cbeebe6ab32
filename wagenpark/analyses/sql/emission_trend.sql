-- uses: vehicle_enriched
WITH means AS (
    SELECT nl_registration_year AS registration_year, powertrain_class, count(*) AS vehicles,
        count(co2_combined_gkm) AS with_combined, count(co2_weighted_gkm) AS with_weighted,
        avg(co2_combined_gkm) AS avg_combined_gkm, avg(co2_weighted_gkm) AS avg_weighted_gkm,
        avg(coalesce(co2_weighted_gkm, co2_combined_gkm)) AS avg_preferred_gkm
    FROM vehicle_enriched
    WHERE nl_registration_year BETWEEN 2010 AND 2026
    GROUP BY ALL
)
SELECT *,
    lag(avg_preferred_gkm) OVER (PARTITION BY powertrain_class ORDER BY registration_year) AS previous_preferred_gkm
FROM means
