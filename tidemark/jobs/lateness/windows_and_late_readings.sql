SELECT 'window' AS route, sensor, pane AS window_start, pane + 10 AS window_end,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value,
    string_agg(t::VARCHAR, ', ' ORDER BY t) AS event_times
FROM arrived_line_readings
WHERE high_t IS NULL OR pane + 10 > high_t
GROUP BY sensor, pane
UNION ALL BY NAME
SELECT 'late' AS route, sensor, t, val
FROM arrived_line_readings
WHERE pane + 10 <= high_t
