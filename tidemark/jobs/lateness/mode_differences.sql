SELECT sensor, pane AS window_start, count(*) AS n_batch, sum(val)::BIGINT AS total_batch, max(val) AS max_batch,
    count(*) FILTER (on_time) AS n_stream, (sum(val) FILTER (on_time))::BIGINT AS total_stream,
    max(val) FILTER (on_time) AS max_stream
FROM (SELECT *, high_t IS NULL OR pane + 10 > high_t - 3 AS on_time FROM arrived_readings)
GROUP BY sensor, pane
HAVING NOT bool_and(on_time)
