WITH curve AS (
    SELECT DISTINCT delay_sec, count(*) OVER (ORDER BY delay_sec) AS on_time, count(*) OVER () AS n
    FROM (SELECT CASE WHEN high_t >= pane + 10 THEN high_t - pane - 9 ELSE 0 END AS delay_sec FROM arrived_readings)
)
SELECT target_percent, coalesce(min(delay_sec), 0) AS delay_sec, coalesce(arg_min(n - on_time, delay_sec), 0) AS n_late
FROM (VALUES (90), (95), (99), (100)) AS targets(target_percent)
LEFT JOIN curve ON 100 * on_time >= target_percent * n
GROUP BY target_percent
