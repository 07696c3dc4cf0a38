-- All legs of the entries that have a finish time and a known leg.
-- uses: entry_legs, entry_checkpoints
SELECT * FROM entry_legs
SEMI JOIN (SELECT * FROM entry_checkpoints WHERE split_name = 'Meta' AND net_time_ms IS NOT NULL)
    USING (athlete_id, race_id, event_id)
QUALIFY count(leg_sec) OVER (PARTITION BY athlete_id, race_id, event_id) > 0
