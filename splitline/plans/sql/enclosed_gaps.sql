-- Untimed checkpoints with the timed ones around them, where both time and distance grow between those.
-- uses: entry_checkpoints
WITH marked AS (
    SELECT *, CASE WHEN net_time_ms IS NOT NULL
                   THEN {'seq': seq, 'name': split_name, 'm': distance_m, 'ms': net_time_ms} END AS timed
    FROM entry_checkpoints
), enclosed AS (
    SELECT *, max(timed) OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY seq) AS a,
           min(timed) OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY seq DESC) AS b
    FROM marked
)
SELECT athlete_id, race_id, event_id, split_name, seq, a, b,
       (a.ms + (b.ms - a.ms) * (distance_m - a.m) / (b.m - a.m)) / 1000 AS even_pace_sec
FROM enclosed
WHERE net_time_ms IS NULL AND b.ms > a.ms AND b.m > a.m
