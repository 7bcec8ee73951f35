SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS row_no, word, n, n / sum(n) OVER () AS share
FROM (SELECT word, count(*) AS n FROM word_occurrences GROUP BY word)
QUALIFY row_no <= 100
