-- uses: enclosed_gaps
SELECT athlete_id, race_id, event_id, split_name, a.name AS from_split, b.name AS to_split,
       even_pace_sec AS net_time_sec
FROM enclosed_gaps
