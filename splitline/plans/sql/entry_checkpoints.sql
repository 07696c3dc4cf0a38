-- Every checkpoint of every entry's course, with the current reading there, if any.
-- uses: distinct_entries, checkpoints, current_passings
SELECT athlete_id, race_id, event_id, split_name, seq, n_checkpoints, c.distance_m, net_time_ms, time_ms, raw_time
FROM distinct_entries
JOIN checkpoints c USING (event_id)
LEFT JOIN current_passings USING (athlete_id, race_id, event_id, split_name)
