-- uses: readable_records
WITH texts AS (
    SELECT field, trim(fields ->> field, ' ' || chr(160)) AS compact, left(fields ->> (field || '_dt'), 10) AS dashed
    FROM (
        SELECT fields, unnest([
            'datum_eerste_toelating', 'datum_eerste_tenaamstelling_in_nederland',
            'datum_tenaamstelling', 'vervaldatum_apk'
        ]) AS field
        FROM readable_records WHERE dataset = 'vehicles'
    )
), dates AS (
    SELECT field,
        if(compact SIMILAR TO '\d{8}' AND compact >= '0001', try_strptime(compact, '%Y%m%d'), NULL) AS plain,
        if(dashed SIMILAR TO '\d{4}-\d\d-\d\d' AND dashed >= '0001', try_strptime(dashed, '%Y-%m-%d'), NULL) AS twin
    FROM texts
)
SELECT field,
    if(plain IS NULL, if(twin IS NULL, 'neither', 'only_twin'),
        if(twin IS NULL, 'only_plain', if(plain = twin, 'agree', 'differ'))) AS outcome,
    count(*) AS records
FROM dates
GROUP BY ALL
