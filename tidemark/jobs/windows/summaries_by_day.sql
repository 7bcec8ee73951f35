SELECT kind, sensor, min(low) AS window_start, max(high) AS window_end,
    (min(low) - (min(low) % 86400 + 86400) % 86400) // 86400 AS day_no,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value
FROM (
    SELECT 'tumbling' AS kind, sensor, val, pane AS label, pane AS low, pane + 10 AS high FROM parsed_readings
    UNION ALL
    SELECT 'sliding', sensor, val, low, low, low + 20
    FROM (SELECT *, unnest([pane - 10, pane]) AS low FROM parsed_readings)
    UNION ALL
    SELECT 'session', sensor, val, sum(opens) OVER (PARTITION BY sensor ORDER BY t), t, t + 7
    FROM (
        SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY sensor ORDER BY t) <= 7 THEN 0 ELSE 1 END AS opens
        FROM parsed_readings
    )
)
GROUP BY kind, sensor, label
