-- The known segments of the complete entries, after the start.
-- uses: segment_times, complete_entries
SELECT athlete_id, race_id, event_id, event_std, split_name, time_split_sec
FROM segment_times JOIN complete_entries USING (athlete_id, race_id, event_id)
WHERE split_name <> 'Salida' AND time_split_sec IS NOT NULL
