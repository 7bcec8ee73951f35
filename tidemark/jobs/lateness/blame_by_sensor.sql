-- Only a reading that sets a new greatest time can close a window.
SELECT closer.sensor, count(DISTINCT closer.seq) AS n_closers, count(*) AS n_late,
    count(*) FILTER (reading.sensor <> closer.sensor) AS n_late_others
FROM usable_readings AS reading
ASOF JOIN (SELECT * FROM arrived_readings WHERE high_t IS NULL OR t > high_t) AS closer ON reading.pane + 13 <= closer.t
WHERE closer.seq < reading.seq
GROUP BY closer.sensor
