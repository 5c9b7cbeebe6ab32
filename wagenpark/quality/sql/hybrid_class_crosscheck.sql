-- uses: vehicle_enriched
SELECT powertrain_class, hybrid_class, count(*) AS vehicles,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY powertrain_class) AS share_of_class_pct
FROM vehicle_enriched
GROUP BY powertrain_class, hybrid_class
