-- Each archived reading with the number of its session under a gap of 7 seconds.
SELECT * EXCLUDE (opens), (sum(opens) OVER (PARTITION BY sensor ORDER BY t))::BIGINT AS session_no
FROM (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY sensor ORDER BY t) <= 7 THEN 0 ELSE 1 END AS opens
    FROM usable_readings
)
