SELECT seq, account, val, n, total, total / n AS average,
    account || ': value=' || val || ' -> count=' || n || ' sum=' || total || ' avg='
        || CASE WHEN total < 0 THEN '-' ELSE '' END || hundredths // 100 || '.' || lpad((hundredths % 100)::VARCHAR, 2, '0')
        AS result_line
FROM (
    SELECT *, (200 * abs(total::HUGEINT) + n) // (2 * n) AS hundredths
    FROM (
        SELECT *, count(*) OVER so_far AS n, (sum(val) OVER so_far)::BIGINT AS total
        FROM parsed_pairs
        WINDOW so_far AS (PARTITION BY account ORDER BY seq)
    )
)
