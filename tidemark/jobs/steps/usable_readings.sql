-- The complete archived readings with a possible time, each with the start of its 10-second pane.
SELECT seq, sensor, t, val, t - (t % 10 + 10) % 10 AS pane
FROM readings
WHERE sensor IS NOT NULL AND val IS NOT NULL AND t BETWEEN -9000000000000 AND 9000000000000
