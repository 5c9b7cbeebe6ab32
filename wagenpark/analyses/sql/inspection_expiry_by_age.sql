-- uses: registration_fact
SELECT vehicle_age_years, powertrain_class, count(*) AS vehicles, count(*) FILTER (apk_expired) AS expired,
    count(*) - count(apk_expired) AS undated, 100 * avg(apk_expired::INT) AS expired_pct
FROM registration_fact
WHERE NOT coalesce(is_exported, false)
GROUP BY ALL
