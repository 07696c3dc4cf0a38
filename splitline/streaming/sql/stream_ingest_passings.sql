-- uses: distinct_entries
SELECT DISTINCT passing_id, athlete_id, race_id, event_id, split_name, net_time_ms,
       CASE WHEN e.race_id IS NULL THEN 'unknown_entry' WHEN c.distance_m IS NULL THEN 'off_course'
            WHEN net_time_ms IS NULL THEN 'no_time' WHEN net_time_ms < 0 THEN 'negative_time'
            ELSE 'accepted' END AS outcome,
       coalesce(epoch_us(received_at) - epoch_us(raw_time) > 600000000, false) AS is_late
FROM passings
LEFT JOIN distinct_entries e USING (athlete_id, race_id, event_id)
LEFT JOIN course_splits c USING (event_id, split_name)
