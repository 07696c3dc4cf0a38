-- uses: split_matrix, pooled_cells
WITH known AS (
    SELECT * FROM pooled_cells WHERE pooling = 'race'
), gaps AS (
    SELECT athlete_id, race_id, event_id, split_name, mean_sec
    FROM split_matrix
    JOIN (SELECT race_id, split_name, max(mean_sec) AS mean_sec FROM known GROUP BY ALL) USING (race_id)
    ANTI JOIN known USING (athlete_id, race_id, event_id, split_name)
), distances AS (
    SELECT own.athlete_id, race_id, own.event_id, other.athlete_id AS donor_id, other.event_id AS donor_event_id,
           sqrt(5 / count(*) * sum((own.z - other.z) * (own.z - other.z))) AS distance
    FROM (SELECT * FROM known SEMI JOIN gaps USING (athlete_id, race_id, event_id)) own
    JOIN known other USING (race_id, split_name)
    GROUP BY ALL
), donors AS (
    SELECT athlete_id, race_id, event_id, split_name, distance, time_split_sec
    FROM gaps
    JOIN distances USING (athlete_id, race_id, event_id)
    JOIN (SELECT athlete_id AS donor_id, race_id, event_id AS donor_event_id, split_name, time_split_sec FROM known)
        USING (donor_id, race_id, donor_event_id, split_name)
    QUALIFY row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split_name
                               ORDER BY round(distance, 9), donor_id, donor_event_id) <= 5
), estimates AS (
    SELECT athlete_id, race_id, event_id, split_name,
           coalesce(avg(time_split_sec) FILTER (round(distance, 9) = 0),
                    sum(time_split_sec / nullif(distance, 0)) / sum(1 / nullif(distance, 0)),
                    max(mean_sec)) AS imputed_sec
    FROM gaps LEFT JOIN donors USING (athlete_id, race_id, event_id, split_name)
    GROUP BY ALL
), fills AS (
    SELECT athlete_id, race_id, event_id, map(list(split_name), list(imputed_sec)) AS fill FROM estimates GROUP BY ALL
)
SELECT athlete_id, race_id, event_id, event_std,
       coalesce(seg_5k, fill['5K']) AS seg_5k, coalesce(seg_10k, fill['10K']) AS seg_10k,
       coalesce(seg_15k, fill['15K']) AS seg_15k, coalesce(seg_20k, fill['20K']) AS seg_20k,
       coalesce(seg_meta, fill['Meta']) AS seg_meta
FROM split_matrix LEFT JOIN fills USING (athlete_id, race_id, event_id)
