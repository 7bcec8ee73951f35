WITH gaps(gap_sec) AS (VALUES (1), (3), (7), (15), (30), (60), (300)),
steps AS (SELECT sensor, t, t - lag(t) OVER (PARTITION BY sensor ORDER BY t) AS step FROM usable_readings),
numbered AS (
    SELECT *, sum(CASE WHEN step <= gap_sec THEN 0 ELSE 1 END) OVER (PARTITION BY gap_sec, sensor ORDER BY t) AS session_no
    FROM (SELECT *, unnest((SELECT list(gap_sec) FROM gaps)) AS gap_sec FROM steps)
),
bursts AS (
    SELECT gap_sec, count(*) AS n, max(t) - min(t) + gap_sec AS length_sec
    FROM numbered
    GROUP BY gap_sec, sensor, session_no
)
SELECT gap_sec, count(n) AS n_sessions, count(*) FILTER (n = 1) AS n_single,
    coalesce(max(length_sec), 0) AS longest_sec, coalesce(max(n), 0) AS largest_n
FROM gaps
LEFT JOIN bursts USING (gap_sec)
GROUP BY gap_sec
