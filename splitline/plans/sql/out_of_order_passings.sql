-- uses: entry_checkpoints
SELECT athlete_id, race_id, event_id, split_name, lag(split_name) OVER along AS prev_split,
       net_time_ms, lag(net_time_ms) OVER along AS prev_net_time_ms,
       CASE WHEN net_time_ms = prev_net_time_ms THEN 'tied' ELSE 'reversed' END AS fault
FROM entry_checkpoints
WHERE net_time_ms IS NOT NULL
WINDOW along AS (PARTITION BY athlete_id, race_id, event_id ORDER BY seq)
QUALIFY net_time_ms <= prev_net_time_ms
