-- uses: segment_times
SELECT athlete_id, race_id, event_id, split_name, prev_split, net_time_sec, time_split_sec
FROM segment_times
WHERE time_split_sec < 0
