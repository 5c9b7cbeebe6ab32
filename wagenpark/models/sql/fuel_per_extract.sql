-- Each plate's fuels in one row, for every extract that has a raw fuel row of it.
-- uses: fuel_entries
WITH collapsed AS (
    SELECT licence_plate, _extracted_at, count(row_id) AS fuel_row_count,
        list_sort(list(DISTINCT fuel_type) FILTER (fuel_type IS NOT NULL)) AS fuels,
        max(COLUMNS('_gkm|power_kw|range_km|standard|hybrid_class'))
    FROM (SELECT DISTINCT kenteken AS licence_plate, _extracted_at FROM raw_fuel WHERE kenteken IS NOT NULL)
    LEFT JOIN fuel_entries USING (licence_plate, _extracted_at)
    GROUP BY licence_plate, _extracted_at
)
SELECT * EXCLUDE (fuels), array_to_string(fuels, '+') AS fuel_combination, len(fuels) AS distinct_fuel_count,
    list_contains(fuels, 'Elektriciteit') AS has_electric,
    list_has_any(fuels, ['Benzine', 'Diesel', 'Lpg', 'Cng', 'Alcohol']) AS has_combustion,
    if(list_contains(fuels, 'Waterstof'), 'FCEV',
        if(has_combustion, if(has_electric, 'Hybrid / PHEV', 'ICE'), if(has_electric, 'BEV', 'Unknown'))
    ) AS powertrain_class
FROM collapsed
