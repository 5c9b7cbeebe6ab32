-- uses: electrification_mart
SELECT registration_year, vehicles AS bev_vehicles, year_total_vehicles, share_of_year_pct, share_change_pp
FROM electrification_mart
WHERE powertrain_class = 'BEV'
