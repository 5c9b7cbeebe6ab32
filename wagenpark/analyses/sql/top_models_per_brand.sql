-- uses: registration_fact
WITH models AS (
    SELECT brand, trade_name, count(*) AS vehicles, count(*) FILTER (powertrain_class = 'BEV') AS bev_vehicles,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY brand) AS share_of_brand_pct
    FROM registration_fact
    GROUP BY brand, trade_name
)
SELECT brand, (row_number() OVER (PARTITION BY brand ORDER BY vehicles DESC, trade_name))::INT AS model_rank,
    * EXCLUDE (brand)
FROM models
WHERE brand IS NOT NULL AND trade_name IS NOT NULL
QUALIFY model_rank <= 3
