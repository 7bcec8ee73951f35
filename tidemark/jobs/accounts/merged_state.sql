SELECT account, new_n AS n, new_total AS total, new_total / nullif(new_n, 0) AS average, change
FROM (
    SELECT account,
        coalesce(saved.n, 0) + coalesce(added.n, 0) AS new_n,
        coalesce(saved.total, 0) + coalesce(added.total, 0) AS new_total,
        CASE WHEN saved.n IS NULL THEN 'inserted' WHEN added.n IS NULL THEN 'unchanged' ELSE 'updated' END AS change
    FROM newest_state AS saved
    FULL JOIN (SELECT account, count(*) AS n, sum(val)::BIGINT AS total FROM parsed_pairs GROUP BY account) AS added
        USING (account)
)
