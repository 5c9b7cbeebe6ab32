-- uses: readable_records
SELECT record_id, s.dataset,
    CASE
        WHEN s.dataset NOT IN ('vehicles', 'fuel', 'body') THEN 'unknown_dataset'
        WHEN fields IS NULL THEN 'unreadable'
        WHEN coalesce(kenteken, '') = '' THEN 'missing_plate'
        WHEN record_id < max(record_id) OVER (
            PARTITION BY s.dataset, kenteken, if(s.dataset = 'fuel', fields ->> 'brandstof_volgnummer', NULL),
                if(s.dataset = 'body', fields ->> 'carrosserie_volgnummer', NULL)
        ) THEN 'superseded'
    END AS reason,
    payload
FROM source_records s LEFT JOIN readable_records USING (record_id)
QUALIFY reason IS NOT NULL
