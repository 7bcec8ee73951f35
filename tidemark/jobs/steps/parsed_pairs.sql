-- The pairs of the raw account feed.
SELECT seq, f[1] AS account, try_cast(f[2] AS INTEGER) AS val
FROM (
    SELECT seq,
        [regexp_replace(x, '^[\t-\r\x1c-\x1f\p{Z}]+|[\t-\r\x1c-\x1f\p{Z}]+$', '', 'g') FOR x IN string_split(line, ',')] AS f
    FROM pair_lines
)
WHERE f[1] <> '' AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS INTEGER) IS NOT NULL
