-- Quotients are made decimal before they are rounded, so that exact halves round away from zero.
-- uses: vehicle_enriched
SELECT md5(brand) AS brand_sk, brand, count(*) AS total_vehicles, count(DISTINCT trade_name) AS distinct_models,
    min(first_nl_registration_date) AS first_seen_in_nl, max(first_nl_registration_date) AS last_seen_in_nl,
    round(avg(catalogue_price_eur)::DECIMAL(24, 9))::DOUBLE AS avg_catalogue_price_eur,
    round(median(catalogue_price_eur::DECIMAL(18, 3)))::DOUBLE AS median_catalogue_price_eur,
    round(avg(co2_combined_gkm)::DECIMAL(24, 11), 1)::DOUBLE AS avg_co2_gkm,
    count(*) FILTER (powertrain_class = 'BEV') AS bev_count,
    round((100 * bev_count / total_vehicles)::DECIMAL(24, 11), 2)::DOUBLE AS bev_share_pct,
    round((100 * count(*) FILTER (is_import) / total_vehicles)::DECIMAL(24, 11), 2)::DOUBLE AS import_share_pct,
    (SELECT arg_max(name, minimum)
        FROM (VALUES ('volume', 10000), ('mainstream', 1000), ('niche', 50), ('marginal', 0)) tiers(name, minimum)
        WHERE minimum <= count(v.brand)) AS brand_tier
FROM vehicle_enriched v
WHERE brand IS NOT NULL
GROUP BY brand
