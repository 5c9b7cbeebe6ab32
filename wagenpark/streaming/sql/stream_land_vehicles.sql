-- uses: read_source_vehicles
SELECT record_id, published_at, v.* EXCLUDE (record_id)
FROM read_source_vehicles v JOIN source_records USING (record_id)
WHERE voertuigsoort = 'Personenauto' AND datum_eerste_toelating >= '20100101'
