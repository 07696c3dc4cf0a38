-- uses: enclosed_gaps, impute_missing_segments, checkpoints
WITH imputed AS (
    SELECT athlete_id, race_id, event_id, seq AS leg_seq, imputed_sec
    FROM impute_missing_segments JOIN checkpoints USING (event_id, split_name)
), shares AS (
    SELECT athlete_id, race_id, event_id, split_name,
           sum(imputed_sec) FILTER (leg_seq <= seq) / sum(imputed_sec) AS part
    FROM enclosed_gaps JOIN imputed USING (athlete_id, race_id, event_id)
    WHERE leg_seq > a.seq AND leg_seq <= b.seq
    GROUP BY athlete_id, race_id, event_id, split_name
    HAVING count(imputed_sec) = max(b.seq - a.seq)
)
SELECT athlete_id, race_id, event_id, split_name, a.name AS from_split, b.name AS to_split,
       CASE WHEN part IS NULL THEN 'distance' ELSE 'knn' END AS method,
       coalesce((a.ms + (b.ms - a.ms) * part) / 1000, even_pace_sec) AS net_time_sec
FROM enclosed_gaps LEFT JOIN shares USING (athlete_id, race_id, event_id, split_name)
