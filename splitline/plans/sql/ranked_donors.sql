-- The first fifteen donors of every hidden cell, by comparing its row with every other in the pool.
-- uses: masked_cells
WITH visible AS (
    SELECT * FROM masked_cells WHERE NOT is_hidden
), distances AS (
    SELECT h.trial, h.athlete_id, h.race_id, h.event_id, h.split_name,
           other.athlete_id AS donor_athlete_id, other.race_id AS donor_race_id, other.event_id AS donor_event_id,
           sqrt(5 / count(*) * sum((own.z - other.z) * (own.z - other.z))) AS distance
    FROM masked_cells h
    JOIN visible own USING (trial, athlete_id, race_id, event_id)
    JOIN visible other ON other.trial = own.trial AND other.pool = own.pool AND other.split_name = own.split_name
    WHERE h.is_hidden
    GROUP BY ALL
)
SELECT d.*, v.time_split_sec AS donor_sec,
       row_number() OVER (PARTITION BY d.trial, d.athlete_id, d.race_id, d.event_id
                          ORDER BY round(distance, 9), donor_athlete_id, donor_race_id,
                               donor_event_id)::INT AS donor_rank
FROM distances d
JOIN visible v ON v.trial = d.trial AND v.split_name = d.split_name
    AND v.athlete_id = donor_athlete_id AND v.race_id = donor_race_id AND v.event_id = donor_event_id
QUALIFY donor_rank <= 15
