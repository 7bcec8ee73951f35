SELECT seq, CASE WHEN t IS NULL THEN 'invalid' WHEN pane + 10 <= high_t - 3 THEN 'late' ELSE 'on_time' END AS route,
    sensor, t, val, high_t - 3 AS watermark
FROM reading_lines
LEFT JOIN arrived_line_readings USING (seq)
