-- Quotients are made decimal before they are rounded, so that exact halves round away from zero.
-- uses: reported
WITH classes AS (
    SELECT registration_year, powertrain_class, count(*) AS vehicles,
        round(avg(co2_combined_gkm)::DECIMAL(24, 11), 1)::DOUBLE AS avg_co2_gkm,
        round(median(catalogue_price_eur::DECIMAL(18, 3)))::DOUBLE AS median_catalogue_price_eur,
        round(avg(electric_range_km)::DECIMAL(24, 11))::DOUBLE AS avg_electric_range_km,
        round(avg(net_max_power_kw)::DECIMAL(24, 11), 1)::DOUBLE AS avg_power_kw,
        year_total_vehicles, round((100 * vehicles / year_total_vehicles)::DECIMAL(24, 11), 2) AS pct
    FROM reported
    NATURAL JOIN (SELECT registration_year, count(*) AS year_total_vehicles FROM reported GROUP BY ALL)
    GROUP BY registration_year, powertrain_class, year_total_vehicles
)
SELECT this.* EXCLUDE (pct), this.pct::DOUBLE AS share_of_year_pct, (this.pct - earlier.pct)::DOUBLE AS share_change_pp
FROM classes this
ASOF LEFT JOIN classes earlier
    ON this.powertrain_class = earlier.powertrain_class AND this.registration_year > earlier.registration_year
