SELECT token, count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq
FROM routed_tokens
WHERE route = 'invalid'
GROUP BY token
