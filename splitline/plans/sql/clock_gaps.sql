-- For every two athletes of an event, the seconds between them at each checkpoint that read both.
-- uses: entry_checkpoints
SELECT race_id, event_id, a.athlete_id AS athlete_a, b.athlete_id AS athlete_b, seq,
       abs(epoch_us(a.raw_time) - epoch_us(b.raw_time)) / 1e6 AS gap_sec
FROM entry_checkpoints a JOIN entry_checkpoints b USING (race_id, event_id, seq)
WHERE a.athlete_id < b.athlete_id AND a.raw_time IS NOT NULL AND b.raw_time IS NOT NULL
