SELECT *, total / nullif(n, 0) AS average
FROM (
    SELECT seq, account, val,
        coalesce(saved.n, 0) + count(*) OVER so_far AS n,
        (coalesce(saved.total, 0) + sum(val) OVER so_far)::BIGINT AS total
    FROM delivered_records
    LEFT JOIN newest_state AS saved USING (account)
    WINDOW so_far AS (PARTITION BY account ORDER BY seq)
)
