SELECT seq, line, reason
FROM reading_fields
WHERE reason IS NOT NULL
