SELECT event_type, hour_start AS window_start, hour_start + 3600 AS window_end,
    count(*) AS n, sum(val) AS total, max(val) AS max_value
FROM timed_events
GROUP BY event_type, hour_start
