-- uses: stage_vehicles
WITH drawn AS (
    SELECT licence_plate, year(first_nl_registration_date)::INT AS registration_year,
        row_number() OVER (PARTITION BY registration_year ORDER BY md5(licence_plate), licence_plate) AS sample_rank,
        count(*) OVER (PARTITION BY registration_year) AS n
    FROM stage_vehicles
    WHERE first_nl_registration_date IS NOT NULL
)
SELECT * EXCLUDE (n), n / ceil(n / 10) AS sample_weight FROM drawn WHERE sample_rank <= ceil(n / 10)
