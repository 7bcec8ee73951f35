SELECT seq, account, val, (sum(val) OVER (PARTITION BY account ORDER BY seq))::BIGINT AS total
FROM delivered_records
