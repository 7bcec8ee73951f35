-- The events with a timestamp, in whole seconds, with the start of their hour and only finite values.
SELECT *, t - (t % 3600 + 3600) % 3600 AS hour_start
FROM (
    SELECT event_type, user_id, CASE WHEN isfinite(value) THEN value END AS val,
        (epoch_us(ts) - (epoch_us(ts) % 1000000 + 1000000) % 1000000) // 1000000 AS t
    FROM events
    WHERE ts IS NOT NULL
)
