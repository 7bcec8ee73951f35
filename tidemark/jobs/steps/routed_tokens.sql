-- Every token of the number feed with its value and its route.
SELECT seq, pos, token, CASE WHEN num IS NULL THEN 'invalid' WHEN num < 0 THEN 'negative' ELSE 'valid' END AS route, num
FROM (
    SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN try_cast(token AS BIGINT) END AS num
    FROM (
        SELECT seq, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS token
        FROM (
            SELECT seq,
                [x FOR x IN regexp_split_to_array(line, '[\t-\r ,]') IF regexp_matches(x, '[^\t-\r\x1c-\x1f\p{Z}]')] AS tokens
            FROM number_lines
        )
    )
)
