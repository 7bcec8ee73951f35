SELECT word, n, word || ' -> ' || n AS result_line
FROM (SELECT word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n FROM word_occurrences)
