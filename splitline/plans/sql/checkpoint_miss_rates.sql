-- uses: entry_checkpoints
WITH marked AS (
    SELECT *, count(net_time_ms) OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY seq DESC) > 0 AS got_there
    FROM entry_checkpoints
)
SELECT race_id, event_id, split_name, count(*) AS n_entries, count(net_time_ms) AS n_timed,
       count(*) FILTER (net_time_ms IS NULL AND got_there) AS n_missed,
       n_missed / nullif(n_missed + n_timed, 0) AS miss_rate
FROM marked
GROUP BY race_id, event_id, split_name
