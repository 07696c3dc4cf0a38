-- uses: segment_times
SELECT athlete_id, race_id, event_id, split_name, passing_id, prev_split, time_split_sec FROM segment_times
