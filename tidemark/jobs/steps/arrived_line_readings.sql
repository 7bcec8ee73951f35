-- Each reading of the raw feed with the greatest time that arrived before it.
SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_t
FROM parsed_readings
