SELECT 'archive' AS feed, seq, sensor, t, val FROM usable_readings
UNION ALL
SELECT 'lines', seq, sensor, t, val FROM parsed_readings
