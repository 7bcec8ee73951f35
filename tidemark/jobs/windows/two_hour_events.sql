SELECT event_type, window_start, window_start + 7200 AS window_end,
    count(*) AS n, sum(val) AS total, max(val) AS max_value
FROM (SELECT *, unnest([hour_start - 3600, hour_start]) AS window_start FROM timed_events)
GROUP BY event_type, window_start
