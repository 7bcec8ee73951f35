SELECT doc_id, generate_subscripts(kept, 1)::INTEGER AS line_no, unnest(kept) AS line
FROM (
    SELECT doc_id,
        [x FOR x IN regexp_split_to_array(text, '\r\n|\n|\r') IF regexp_matches(x, '[^\t-\r\x1c-\x1f\p{Z}]')] AS kept
    FROM documents
)
