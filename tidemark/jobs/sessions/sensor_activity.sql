SELECT sensor, count(*) AS n_sessions, sum(n)::BIGINT AS n, sum(length_sec)::BIGINT AS active_sec,
    max(length_sec) AS longest_sec, max(pause_sec) AS longest_pause_sec
FROM (
    SELECT sensor, count(*) AS n, max(t) + 7 - min(t) AS length_sec,
        min(t) - lag(max(t) + 7) OVER (PARTITION BY sensor ORDER BY session_no) AS pause_sec
    FROM labelled_readings
    GROUP BY sensor, session_no
)
GROUP BY sensor
