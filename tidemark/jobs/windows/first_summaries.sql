SELECT (row_number() OVER (ORDER BY pane, sensor))::INTEGER AS row_no, sensor, pane AS window_start, pane + 10 AS window_end,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value,
    count(*) OVER () AS result_count
FROM usable_readings
GROUP BY sensor, pane
QUALIFY row_no <= 1000
