SELECT submission_id, verdict,
    CASE WHEN verdict = 'accepted'
        THEN coalesce(parallelism, CASE scenario WHEN 'partitioning' THEN 4 WHEN 'late-data' THEN 1 ELSE 2 END)
    END AS parallelism,
    CASE WHEN verdict = 'accepted' THEN coalesce(delay_sec, CASE scenario WHEN 'late-data' THEN 0 ELSE 3 END) END AS delay_sec,
    CASE WHEN verdict = 'accepted' THEN CASE run_mode WHEN 'BATCH' THEN 'BATCH' ELSE 'STREAMING' END END AS run_mode
FROM (
    SELECT *,
        CASE
            WHEN scenario IS NULL OR scenario NOT IN (
                'wordcount', 'partitioning', 'tumbling', 'sliding', 'session', 'late-data', 'keyed-state', 'side-outputs'
            ) THEN 'unknown_scenario'
            WHEN NOT regexp_matches(input_text, '[^\t-\r\x1c-\x1f\p{Z}]') THEN 'empty_input'
            WHEN length(regexp_replace(input_text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 100000 THEN 'input_too_large'
            WHEN parallelism NOT BETWEEN 1 AND 8 THEN 'bad_parallelism'
            WHEN delay_sec NOT BETWEEN 0 AND 3600 THEN 'bad_delay'
            ELSE 'accepted'
        END AS verdict
    FROM submissions
)
