-- Every word of the text feed. Full Unicode lower-casing turns U+0130 into 'i' and a combining dot.
SELECT seq, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
FROM (
    SELECT seq, regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9_]+') AS words
    FROM text_lines
)
