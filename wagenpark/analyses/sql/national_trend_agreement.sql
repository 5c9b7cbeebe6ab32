-- uses: national_validation
WITH both_series AS (
    SELECT 'raw' AS series, registration_year, raw_bev_pct AS own, published_bev_pct AS published
    FROM national_validation
    UNION ALL
    SELECT 'matched', registration_year, matched_bev_pct, published_bev_pct FROM national_validation
), steps AS (
    SELECT y.*, sign(y.own - earlier.own) = sign(y.published - earlier.published) AS agrees
    FROM both_series y
    LEFT JOIN both_series earlier ON earlier.series = y.series AND earlier.registration_year = y.registration_year - 1
    WHERE y.own IS NOT NULL AND y.published IS NOT NULL
)
SELECT series, count(*) AS years, avg(published - own) AS mean_gap_pp,
    if(min(own) < max(own) AND min(published) < max(published), corr(own, published), NULL) AS correlation,
    if(min(published) < max(published), regr_slope(own, published), NULL) AS slope,
    count(agrees) AS steps, count(*) FILTER (agrees) AS steps_in_same_direction
FROM steps
GROUP BY series
