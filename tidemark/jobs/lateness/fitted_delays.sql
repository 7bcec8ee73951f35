WITH needs AS (
    SELECT sensor, CASE WHEN high_t >= pane + 10 THEN high_t - pane - 9 ELSE 0 END AS needed,
        2 * row_number() OVER (ORDER BY seq) <= count(*) OVER () + 1 AS is_training
    FROM arrived_readings
),
fitted AS (
    SELECT sensor, list(needed ORDER BY needed DESC)[count(*) // 20 + 1] AS delay_sec
    FROM needs
    WHERE is_training
    GROUP BY sensor
)
SELECT sensor, count(*) FILTER (is_training) AS n_train, count(*) FILTER (NOT is_training) AS n_test,
    coalesce(fitted.delay_sec, 3) AS delay_sec,
    count(*) FILTER (NOT is_training AND needed > coalesce(fitted.delay_sec, 3)) AS n_late_fitted,
    count(*) FILTER (NOT is_training AND needed > 3) AS n_late_default
FROM needs
LEFT JOIN fitted USING (sensor)
GROUP BY sensor, fitted.delay_sec
