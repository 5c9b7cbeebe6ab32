-- uses: reported, brand_dimension
SELECT registration_year, coalesce(brand_tier, 'unbranded') AS brand_tier, count(*) AS vehicles,
    count(DISTINCT brand) AS brands, count(*) FILTER (powertrain_class = 'BEV') AS bev_vehicles,
    100 * bev_vehicles / vehicles AS bev_share_pct,
    count(*) FILTER (powertrain_class = 'BEV' AND catalogue_price_eur > median_catalogue_price_eur)
        AS bev_above_brand_median
FROM reported LEFT JOIN brand_dimension USING (brand)
GROUP BY 1, 2
