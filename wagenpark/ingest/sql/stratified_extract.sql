-- uses: vehicles_in_scope
WITH drawn AS (
    SELECT record_id, kenteken, year(first_nl_registration_date)::INT AS registration_year,
        row_number() OVER (PARTITION BY registration_year ORDER BY md5(record_id::VARCHAR), record_id) AS place,
        count(*) OVER (PARTITION BY registration_year) AS n
    FROM vehicles_in_scope
)
SELECT record_id, kenteken, registration_year, n / ceil(n / 5) AS sample_weight FROM drawn WHERE place <= ceil(n / 5)
