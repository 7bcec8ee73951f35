-- Every raw reading line with its fields, and the reason why it is no reading if it is none.
SELECT *,
    CASE
        WHEN line IS NULL OR NOT regexp_matches(line, '[^\t-\r\x1c-\x1f\p{Z}]') THEN 'blank'
        WHEN len(f) <> 3 THEN 'field_count'
        WHEN t IS NULL OR t NOT BETWEEN -9000000000000 AND 9000000000000 THEN 'bad_time'
        WHEN val IS NULL THEN 'bad_value'
    END AS reason
FROM (
    SELECT *, f[1] AS sensor,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS t,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS val
    FROM (
        SELECT seq, line,
            [regexp_replace(x, '^[\t-\r\x1c-\x1f\p{Z}]+|[\t-\r\x1c-\x1f\p{Z}]+$', '', 'g') FOR x IN string_split(line, ',')] AS f
        FROM reading_lines
    )
)
