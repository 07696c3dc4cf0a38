-- uses: current_passings
SELECT athlete_id, race_id, event_id, split_name, net_time_ms, distance_m
FROM current_passings
ORDER BY athlete_id, race_id, event_id, net_time_ms NULLS LAST, distance_m NULLS LAST, split_name
