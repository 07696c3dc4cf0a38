-- uses: entry_checkpoints
WITH silences AS (
    SELECT race_id, event_id, split_name, raw_time AS silent_from,
           lead(raw_time) OVER (PARTITION BY race_id, event_id, split_name ORDER BY raw_time) AS silent_until
    FROM entry_checkpoints
    WHERE raw_time IS NOT NULL
    QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 60000000
), neighbours AS (
    SELECT *, epoch_us(lag(raw_time) OVER along) AS t0, epoch_us(lead(raw_time) OVER along) AS t1,
           lag(distance_m) OVER along AS d0, lead(distance_m) OVER along AS d1
    FROM entry_checkpoints
    WINDOW along AS (PARTITION BY athlete_id, race_id, event_id ORDER BY seq)
), crossings AS (
    SELECT race_id, event_id, split_name,
           (t0 + floor((t1 - t0) * (distance_m - d0) / (d1 - d0))::BIGINT + 500) // 1000 * 1000 AS crossed_us
    FROM neighbours
    WHERE raw_time IS NULL AND t1 > t0 AND d1 > d0
)
SELECT race_id, event_id, split_name, silent_from, silent_until, count(*) AS n_unread
FROM silences JOIN crossings USING (race_id, event_id, split_name)
WHERE crossed_us > epoch_us(silent_from) AND crossed_us < epoch_us(silent_until)
GROUP BY ALL
HAVING count(*) >= 2
