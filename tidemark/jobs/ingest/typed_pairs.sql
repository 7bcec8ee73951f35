SELECT seq, account, val
FROM parsed_pairs
