-- uses: clock_gaps
WITH RECURSIVE links AS (
    SELECT DISTINCT race_id, event_id, athlete_a, athlete_b
    FROM clock_gaps
    WHERE gap_sec <= 3
    QUALIFY lag(seq, 2) OVER (PARTITION BY race_id, event_id, athlete_a, athlete_b ORDER BY seq) = seq - 2
), arcs AS (
    SELECT race_id, event_id, unnest([athlete_a, athlete_b]) AS athlete_id, unnest([athlete_b, athlete_a]) AS partner
    FROM links
), reached AS (
    SELECT race_id, event_id, athlete_id, athlete_id AS origin FROM arcs
    UNION
    SELECT race_id, event_id, partner, origin
    FROM reached JOIN arcs USING (race_id, event_id, athlete_id)
    WHERE origin < partner
)
SELECT athlete_id, race_id, event_id, min(origin) AS pack_id,
       count(*) OVER (PARTITION BY race_id, event_id, min(origin)) AS pack_size
FROM reached
GROUP BY athlete_id, race_id, event_id
