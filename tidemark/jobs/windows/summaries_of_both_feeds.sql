SELECT sensor, pane AS window_start, count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value
FROM (SELECT * FROM arrived_readings UNION ALL SELECT * FROM arrived_line_readings)
WHERE high_t IS NULL OR pane + 10 > high_t - 3
GROUP BY sensor, pane
