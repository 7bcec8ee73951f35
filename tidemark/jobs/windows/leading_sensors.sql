SELECT pane AS window_start, (row_number() OVER (PARTITION BY pane ORDER BY sum(val) DESC, sensor))::INTEGER AS row_no,
    sensor, count(*) AS n, sum(val)::BIGINT AS total
FROM usable_readings
GROUP BY pane, sensor
QUALIFY row_no <= 3
