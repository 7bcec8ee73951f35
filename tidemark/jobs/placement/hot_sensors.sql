SELECT sensor, n, n / everything AS share, everything // n AS max_parallelism
FROM (SELECT sensor, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS everything FROM readings GROUP BY sensor)
WHERE 200 * n >= everything
