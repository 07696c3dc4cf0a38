-- uses: checkpoints
WITH seen AS (
    SELECT athlete_id, race_id, event_id, split_name, seq, min(received_at) AS seen_at
    FROM passings JOIN checkpoints USING (event_id, split_name)
    WHERE net_time_ms IS NOT NULL
    GROUP BY ALL
), raised AS (
    SELECT athlete_id, race_id, event_id, c.split_name, min(seen_at) AS raised_at
    FROM seen s JOIN checkpoints c USING (event_id)
    WHERE s.seq > c.seq
    GROUP BY ALL
)
SELECT athlete_id, race_id, event_id, split_name, raised_at, seen_at AS cleared_at
FROM raised LEFT JOIN seen USING (athlete_id, race_id, event_id, split_name)
WHERE seen_at IS NULL OR seen_at > raised_at
