-- uses: vehicles_in_scope
WITH counted AS (
    SELECT year(first_nl_registration_date)::INT AS registration_year, count(*) AS source_count,
        count(*) FILTER (fifth = 1) AS capped_count
    FROM (SELECT *, ntile(5) OVER (ORDER BY record_id) AS fifth FROM vehicles_in_scope)
    GROUP BY ALL
)
SELECT *, 100 * source_count / sum(source_count) OVER () AS source_pct,
    100 * capped_count / sum(capped_count) OVER () AS capped_pct, capped_pct / source_pct AS representation
FROM counted
