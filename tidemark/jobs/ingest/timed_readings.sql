SELECT seq, sensor, t, val, make_timestamp(t * 1000000) AS event_time
FROM parsed_readings
