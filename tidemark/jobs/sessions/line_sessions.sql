SELECT sensor, min(t) AS window_start, max(t) + 7 AS window_end,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value,
    string_agg(t::VARCHAR, ', ' ORDER BY t) AS event_times
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY sensor ORDER BY t) AS session_no
    FROM (
        SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY sensor ORDER BY t) <= 7 THEN 0 ELSE 1 END AS opens
        FROM parsed_readings
    )
)
GROUP BY sensor, session_no
