-- uses: entry_checkpoints
WITH missing AS (
    SELECT *, seq - row_number() OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY seq) AS run
    FROM entry_checkpoints
    WHERE net_time_ms IS NULL
)
SELECT athlete_id, race_id, event_id, arg_min(split_name, seq) AS first_missing,
       arg_max(split_name, seq) AS last_missing,
       count(*)::INT AS n_splits,
       CASE WHEN count(*) = max(n_checkpoints) THEN 'whole' WHEN min(seq) = 1 THEN 'leading'
            WHEN max(seq) = max(n_checkpoints) THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM missing
GROUP BY athlete_id, race_id, event_id, run
