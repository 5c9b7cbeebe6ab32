-- The vehicle records that an extract is meant to take, with three of their dates typed.
-- uses: readable_records
WITH cars AS (
    SELECT *, fields ->> 'datum_tenaamstelling' AS registered,
        trim(registered, ' ' || chr(160)) AS current_registration_date,
        trim(fields ->> 'datum_eerste_tenaamstelling_in_nederland', ' ' || chr(160)) AS first_nl_registration_date,
        trim(fields ->> 'vervaldatum_apk', ' ' || chr(160)) AS apk_expiry_date
    FROM readable_records
    WHERE dataset = 'vehicles' AND (fields ->> 'voertuigsoort') = 'Personenauto'
        AND (fields ->> 'datum_eerste_toelating') >= '20100101'
)
SELECT record_id, dataset, kenteken, fields, held, registered,
    CASE WHEN regexp_full_match(COLUMNS('_date'), '[0-9]{8}') AND COLUMNS('_date') >= '0001'
        THEN try_strptime(COLUMNS('_date'), '%Y%m%d')::DATE END
FROM cars
