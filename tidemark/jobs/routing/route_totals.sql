SELECT route, count(token) AS n, count(DISTINCT seq) AS n_lines,
    min(num) AS min_num, max(num) AS max_num, sum(num)::DECIMAL(38, 0) AS total
FROM (VALUES ('valid'), ('negative'), ('invalid')) AS routes(route)
LEFT JOIN routed_tokens USING (route)
GROUP BY route
