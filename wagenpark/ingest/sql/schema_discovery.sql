-- uses: readable_records
WITH considered AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS dataset_records,
        row_number() OVER (PARTITION BY dataset ORDER BY record_id) AS place
    FROM readable_records
    WHERE dataset <> 'vehicles' OR (fields ->> 'voertuigsoort') = 'Personenauto'
)
SELECT dataset, field, count(*) AS records, dataset_records, left(arg_min(fields, record_id) ->> field, 44) AS example,
    min(place) <= 50 AS in_first_50
FROM (SELECT *, unnest(held) AS field FROM considered)
GROUP BY dataset, field, dataset_records
