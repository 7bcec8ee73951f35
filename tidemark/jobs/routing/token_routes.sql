SELECT seq, pos, token, route, num,
    CASE route
        WHEN 'invalid' THEN 'INVALID (side output): ''' || token || ''' is not a number'
        WHEN 'negative' THEN 'NEGATIVE (side output): ' || num
        ELSE 'VALID (main output): ' || num
    END AS result_line
FROM routed_tokens
