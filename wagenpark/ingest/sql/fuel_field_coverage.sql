-- uses: readable_records
WITH described AS (
    SELECT held, trim(fields ->> 'brandstof_omschrijving', ' ' || chr(160)) AS fuel
    FROM readable_records WHERE dataset = 'fuel' AND fuel <> ''
)
SELECT upper(fuel[1]) || lower(fuel[2:]) AS fuel_type, field, count(*) AS records,
    count(*) FILTER (list_contains(held, field)) AS filled, 100 * filled / records AS fill_pct
FROM (SELECT *, unnest((SELECT list_distinct(flatten(list(held))) FROM described)) AS field FROM described)
GROUP BY fuel_type, field
