-- Only a reading that sets a new greatest time can close a window.
SELECT reading.pane AS window_start, closer.seq AS fired_seq, closer.t AS fired_t,
    count(DISTINCT reading.sensor) FILTER (closer.seq IS NULL OR reading.seq < closer.seq) AS n_results,
    count(*) FILTER (reading.seq > closer.seq) AS n_late
FROM usable_readings AS reading
ASOF LEFT JOIN (SELECT * FROM arrived_readings WHERE high_t IS NULL OR t > high_t) AS closer ON reading.pane + 13 <= closer.t
GROUP BY reading.pane, closer.seq, closer.t
