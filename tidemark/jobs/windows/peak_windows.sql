SELECT sensor, window_start, window_start + 20 AS window_end,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value
FROM (SELECT *, unnest([pane - 10, pane]) AS window_start FROM usable_readings)
GROUP BY sensor, window_start
QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY total DESC, window_start) = 1
