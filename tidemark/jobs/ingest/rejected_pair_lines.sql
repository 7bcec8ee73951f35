SELECT seq, line,
    CASE
        WHEN line IS NULL OR NOT regexp_matches(line, '[^\t-\r\x1c-\x1f\p{Z}]') THEN 'blank'
        WHEN NOT contains(line, ',') THEN 'field_count'
        WHEN regexp_matches(line, '^[\t-\r\x1c-\x1f\p{Z}]*,') THEN 'no_account'
        ELSE 'bad_value'
    END AS reason
FROM pair_lines
ANTI JOIN parsed_pairs USING (seq)
