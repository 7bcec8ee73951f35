SELECT sensor, min(t) AS window_start, max(t) + 7 AS window_end,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value
FROM labelled_readings
GROUP BY sensor, session_no
