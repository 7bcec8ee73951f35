-- The readings of the raw feed, each with the start of its 10-second pane.
SELECT seq, sensor, t, val, t - (t % 10 + 10) % 10 AS pane
FROM reading_fields
WHERE reason IS NULL
