SELECT account, count(*) AS n, sum(val)::BIGINT AS total
FROM delivered_records
GROUP BY account
