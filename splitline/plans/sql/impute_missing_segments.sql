-- uses: finisher_legs
WITH scaled AS (
    SELECT *, avg(leg_sec) OVER same_leg AS mean_sec,
           (leg_sec - avg(leg_sec) OVER same_leg)
               / CASE WHEN min(leg_sec) OVER same_leg = max(leg_sec) OVER same_leg THEN 1
                      ELSE stddev_pop(leg_sec) OVER same_leg END AS z
    FROM finisher_legs
    WINDOW same_leg AS (PARTITION BY race_id, event_id, split_name)
), gaps AS (
    SELECT athlete_id, race_id, event_id, split_name, mean_sec FROM scaled WHERE leg_sec IS NULL
), known AS (
    SELECT * FROM scaled WHERE leg_sec IS NOT NULL
), distances AS (
    SELECT race_id, event_id, own.athlete_id, other.athlete_id AS donor_id,
           sqrt(max(own.n_legs) / count(*) * sum((own.z - other.z) * (own.z - other.z))) AS distance
    FROM (SELECT * FROM known SEMI JOIN gaps USING (athlete_id, race_id, event_id)) own
    JOIN known other USING (race_id, event_id, split_name)
    GROUP BY ALL
), donors AS (
    SELECT athlete_id, race_id, event_id, split_name, distance, leg_sec
    FROM gaps
    JOIN distances USING (athlete_id, race_id, event_id)
    JOIN (SELECT athlete_id AS donor_id, race_id, event_id, split_name, leg_sec FROM known)
        USING (donor_id, race_id, event_id, split_name)
    QUALIFY row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split_name
                               ORDER BY round(distance, 9), donor_id) <= 5
)
SELECT athlete_id, race_id, event_id, split_name, count(leg_sec)::INT AS n_donors,
       coalesce(avg(leg_sec) FILTER (round(distance, 9) = 0),
                sum(leg_sec / nullif(distance, 0)) / sum(1 / nullif(distance, 0)),
                max(mean_sec)) AS imputed_sec
FROM gaps LEFT JOIN donors USING (athlete_id, race_id, event_id, split_name)
GROUP BY ALL
