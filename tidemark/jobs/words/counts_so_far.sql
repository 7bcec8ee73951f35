SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n
FROM word_occurrences
