SELECT 'WINDOW [' || pane || 's, ' || (pane + 10) || 's) key=' || sensor || ' count=' || count(*) || ' sum=' || sum(val)
    || ' max=' || max(val) || ' events=[' || string_agg(t::VARCHAR, ', ' ORDER BY t) || ']' AS result_line
FROM arrived_readings
WHERE high_t IS NULL OR pane + 10 > high_t
GROUP BY sensor, pane
UNION ALL
SELECT 'LATE event key=' || sensor || ' time=' || t || 's value=' || val || ' (side output)'
FROM arrived_readings
WHERE pane + 10 <= high_t
