SELECT *, CASE WHEN n_late = 0 THEN 'unchanged' WHEN n_late = n THEN 'inserted' ELSE 'updated' END AS change
FROM (
    SELECT sensor, pane AS window_start, count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value,
        count(*) FILTER (pane + 10 <= high_t) AS n_late
    FROM arrived_readings
    GROUP BY sensor, pane
)
