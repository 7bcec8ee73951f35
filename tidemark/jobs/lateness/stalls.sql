SELECT high_t - 3 AS watermark, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n,
    count(*) FILTER (pane + 10 <= high_t - 3) AS n_late
FROM arrived_readings
WHERE high_t IS NOT NULL
GROUP BY high_t
