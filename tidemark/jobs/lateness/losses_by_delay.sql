WITH delays AS (SELECT unnest([0, 1, 3, 10, 30, 60, 300, 900, 3600])::BIGINT AS delay_sec),
per_window AS (
    SELECT delay_sec, count(*) AS n, count(*) FILTER (high_t >= pane + 10 + delay_sec) AS n_late
    FROM (SELECT *, unnest((SELECT list(delay_sec) FROM delays)) AS delay_sec FROM arrived_readings)
    GROUP BY delay_sec, sensor, pane
)
SELECT delay_sec, coalesce(sum(n), 0)::BIGINT AS n, coalesce(sum(n_late), 0)::BIGINT AS n_late,
    count(*) FILTER (n_late > 0) AS n_windows_hit, count(*) FILTER (n_late = n) AS n_windows_lost
FROM delays
LEFT JOIN per_window USING (delay_sec)
GROUP BY delay_sec
