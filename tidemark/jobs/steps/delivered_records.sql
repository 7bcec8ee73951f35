-- The usable records of the repeating account feed, each once.
SELECT DISTINCT seq, account, val
FROM pair_deliveries
WHERE account <> '' AND val IS NOT NULL
