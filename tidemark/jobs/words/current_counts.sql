SELECT word, count(*) AS n, max(seq) AS last_seq
FROM word_occurrences
GROUP BY word
