SELECT seq, sensor, t, high_t - 3 AS watermark, CASE WHEN high_t > t THEN high_t - t ELSE 0 END AS lag_sec
FROM arrived_readings
