SELECT word, count(*) AS n, word || ' -> ' || count(*) AS result_line
FROM word_occurrences
GROUP BY word
