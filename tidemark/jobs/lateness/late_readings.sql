SELECT seq, sensor, t, val, pane + 10 AS window_end, high_t - 3 AS watermark, high_t - 3 - (pane + 10) AS overdue_sec
FROM arrived_readings
WHERE pane + 10 <= high_t - 3
