SELECT sensor, window_start, window_start + 20 AS window_end,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value,
    string_agg(t::VARCHAR, ', ' ORDER BY t) AS event_times
FROM (SELECT *, unnest([pane - 10, pane]) AS window_start FROM arrived_readings)
WHERE high_t IS NULL OR window_start + 20 > high_t - 3
GROUP BY sensor, window_start
