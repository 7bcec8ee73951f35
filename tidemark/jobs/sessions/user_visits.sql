SELECT user_id, min(t) AS window_start, max(t) + 1800 AS window_end,
    count(*) AS n, sum(val) AS total, max(val) AS max_value
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t) AS visit_no
    FROM (
        SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS opens
        FROM timed_events
        WHERE user_id IS NOT NULL
    )
)
GROUP BY user_id, visit_no
