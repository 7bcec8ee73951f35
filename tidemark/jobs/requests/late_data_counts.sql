WITH requests AS (
    SELECT submission_id, run_mode, coalesce(delay_sec, 0) AS delay_sec,
        coalesce(
            regexp_split_to_array(input_text, '\r\n|\n|\r'),
            ['a,1,1', 'a,4,1', 'a,12,1', 'a,3,1', 'a,15,1', 'a,25,1', 'a,8,1', 'a,27,1']
        ) AS input_lines
    FROM submissions
    WHERE scenario = 'late-data' AND coalesce(delay_sec, 0) BETWEEN 0 AND 3600
),
fields AS (
    SELECT * EXCLUDE (line),
        [regexp_replace(x, '^[\t-\r\x1c-\x1f\p{Z}]+|[\t-\r\x1c-\x1f\p{Z}]+$', '', 'g') FOR x IN string_split(line, ',')] AS f
    FROM (
        SELECT submission_id, run_mode, delay_sec, generate_subscripts(input_lines, 1) AS place, unnest(input_lines) AS line
        FROM requests
    )
),
arrivals AS (
    SELECT *, t - (t % 10 + 10) % 10 AS pane,
        max(t) OVER (PARTITION BY submission_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_t
    FROM (SELECT *, f[1] AS sensor, try_cast(f[2] AS BIGINT) AS t FROM fields)
    WHERE len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND t BETWEEN -9000000000000 AND 9000000000000
        AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
),
marked AS (
    SELECT submission_id, sensor, pane,
        coalesce(run_mode IS DISTINCT FROM 'BATCH' AND high_t >= pane + 10 + delay_sec, false) AS is_late
    FROM arrivals
)
SELECT submission_id, count(pane) AS n, count(*) FILTER (is_late) AS n_late,
    count(DISTINCT (sensor, pane)) FILTER (NOT is_late) AS n_windows
FROM requests
LEFT JOIN marked USING (submission_id)
GROUP BY submission_id
