-- uses: powertrain_classes, stage_fuel
WITH counted AS (
    SELECT check_name,
        (SELECT count(*) FROM powertrain_classes WHERE list_contains(classes, powertrain_class)) AS vehicles,
        (SELECT count(*) FROM stage_fuel NATURAL SEMI JOIN powertrain_classes WHERE fuel_type = fuel) AS fuel_rows,
        (SELECT count(*) FROM stage_fuel NATURAL ANTI JOIN powertrain_classes WHERE fuel_type = fuel) AS orphan_rows
    FROM (VALUES ('hydrogen', 'Waterstof', ['FCEV']), ('electric', 'Elektriciteit', ['BEV', 'Hybrid / PHEV', 'FCEV']))
        checks(check_name, fuel, classes)
)
SELECT *, fuel_rows - vehicles AS difference, fuel_rows = vehicles AS balanced FROM counted
