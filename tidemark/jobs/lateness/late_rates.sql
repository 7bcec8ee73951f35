SELECT sensor, count(*) AS n, count(*) FILTER (pane + 10 <= high_t - 3) AS n_late,
    count(*) FILTER (pane + 10 <= high_t - 3) / count(*) AS late_share,
    count(*) FILTER (pane + 10 <= own_high_t - 3) AS n_late_own
FROM (
    SELECT *, max(t) OVER (PARTITION BY sensor ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_high_t
    FROM arrived_readings
)
GROUP BY sensor
