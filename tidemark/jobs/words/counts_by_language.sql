SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (
    SELECT doc_id, lang, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9_]+')) AS word
    FROM documents
)
GROUP BY lang, word
