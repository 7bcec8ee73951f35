SELECT *, count(*) OVER so_far AS n_windows, (sum(total) OVER so_far)::BIGINT AS running_total,
    sum(total) OVER so_far / count(*) OVER so_far AS average
FROM (
    SELECT sensor, pane AS window_start, sum(val)::BIGINT AS total
    FROM arrived_readings
    WHERE high_t IS NULL OR pane + 10 > high_t - 3
    GROUP BY sensor, pane
)
WINDOW so_far AS (PARTITION BY sensor ORDER BY window_start)
