-- A sensor's window is open from its first on-time reading up to and including its closer.
WITH states AS (
    SELECT min(reading.seq) AS opener_seq, closer.seq AS closer_seq
    FROM usable_readings AS reading
    ASOF LEFT JOIN (SELECT * FROM arrived_readings WHERE high_t IS NULL OR t > high_t) AS closer
        ON reading.pane + 13 <= closer.t
    WHERE closer.seq IS NULL OR reading.seq < closer.seq
    GROUP BY reading.sensor, reading.pane, closer.seq
),
firings AS (SELECT closer_seq AS fired_seq, count(*) AS n_released FROM states GROUP BY closer_seq)
SELECT fired_seq, count(*) AS n_open, n_released
FROM firings
JOIN states ON fired_seq BETWEEN opener_seq AND coalesce(closer_seq, 9223372036854775807)
GROUP BY fired_seq, n_released
