SELECT size_sec, sensor, t - (t % size_sec + size_sec) % size_sec AS window_start,
    count(*) AS n, sum(val)::BIGINT AS total, max(val) AS max_value, sum(val) / count(*) AS average
FROM (SELECT *, unnest([10, 60, 3600]) AS size_sec FROM usable_readings)
GROUP BY ALL
