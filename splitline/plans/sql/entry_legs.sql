-- Every leg of every entry's course, with its seconds if it is known.
-- uses: entry_checkpoints
SELECT athlete_id, race_id, event_id, b.split_name, a.split_name AS from_split, b.seq, b.n_checkpoints - 1 AS n_legs,
       b.distance_m - a.distance_m AS leg_m,
       CASE WHEN b.net_time_ms > a.net_time_ms THEN (b.net_time_ms - a.net_time_ms) / 1000 END AS leg_sec
FROM entry_checkpoints a JOIN entry_checkpoints b USING (athlete_id, race_id, event_id)
WHERE b.seq = a.seq + 1
