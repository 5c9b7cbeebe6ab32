-- The fact rows of the years that the reports cover.
-- uses: registration_fact
SELECT *, nl_registration_year AS registration_year FROM registration_fact
WHERE nl_registration_year BETWEEN 2010 AND 2026
