-- uses: typed_vehicles
SELECT DISTINCT row_id, licence_plate, _extracted_at, year(first_nl_registration_date)::INT AS nl_registration_year,
    if(nl_registration_year > 2100, 'above', 'below') AS violation
FROM typed_vehicles
WHERE licence_plate IS NOT NULL AND nl_registration_year NOT BETWEEN 1900 AND 2100
