SELECT seq, sensor, t, session_no, min(t) OVER burst AS window_start, max(t) OVER burst + 7 AS window_end
FROM labelled_readings
WINDOW burst AS (PARTITION BY sensor, session_no)
