SELECT window_start, window_start + 3600 AS window_end,
    sum(n)::BIGINT AS n, sum(total)::BIGINT AS total, max(max_value) AS max_value
FROM (
    SELECT *, unnest(range(pane - 3590, pane + 10, 10)) AS window_start
    FROM (SELECT pane, count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value FROM usable_readings GROUP BY pane)
)
GROUP BY window_start
