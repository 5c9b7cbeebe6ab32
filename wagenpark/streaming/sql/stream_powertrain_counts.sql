-- uses: fuel_by_vehicle
SELECT powertrain_class, count(*) AS plates, sum(fuel_row_count)::BIGINT AS fuel_rows FROM fuel_by_vehicle GROUP BY ALL
