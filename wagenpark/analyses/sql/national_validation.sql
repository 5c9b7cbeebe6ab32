-- uses: reported
WITH shares AS (
    SELECT reported.registration_year, count(*) AS vehicles, published_bev_pct AS published,
        round((100 * avg((powertrain_class = 'BEV')::INT))::DECIMAL(24, 11), 2) AS plain,
        round((100 * avg((powertrain_class = 'BEV')::INT) FILTER (NOT is_import))::DECIMAL(24, 11), 2) AS domestic
    FROM reported LEFT JOIN national_figures USING (registration_year)
    GROUP BY ALL
)
SELECT y.registration_year, y.vehicles, y.plain::DOUBLE AS raw_bev_pct, y.domestic::DOUBLE AS matched_bev_pct,
    y.published::DOUBLE AS published_bev_pct, (y.domestic - y.plain)::DOUBLE AS import_effect_pp,
    (y.published - y.domestic)::DOUBLE AS remaining_gap_pp,
    sign(y.plain - earlier.plain) = sign(y.published - earlier.published) AS same_direction
FROM shares y LEFT JOIN shares earlier ON earlier.registration_year = y.registration_year - 1
