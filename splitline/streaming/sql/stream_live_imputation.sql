-- uses: checkpoints
WITH latest AS (
    SELECT *, received_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_live
    FROM passings SEMI JOIN entries USING (athlete_id, race_id, event_id)
    QUALIFY row_number() OVER (PARTITION BY is_live, athlete_id, race_id, event_id, split_name
                               ORDER BY passing_id DESC) = 1
), timed AS (
    SELECT is_live, athlete_id, race_id, event_id, seq, n_checkpoints, net_time_ms,
           max(seq) OVER (PARTITION BY is_live, athlete_id, race_id, event_id) AS reached
    FROM latest JOIN checkpoints USING (event_id, split_name)
    WHERE net_time_ms IS NOT NULL
), legs AS (
    SELECT b.*, (b.net_time_ms - a.net_time_ms) / 1000 AS leg_sec
    FROM timed a JOIN timed b USING (is_live, athlete_id, race_id, event_id)
    WHERE b.seq = a.seq + 1 AND b.net_time_ms > a.net_time_ms
), history AS (
    SELECT athlete_id AS donor_id, race_id AS donor_race_id, event_id, seq, leg_sec AS donor_sec
    FROM legs
    WHERE NOT is_live
    QUALIFY count(*) OVER (PARTITION BY athlete_id, race_id, event_id) = n_checkpoints - 1
), scales AS (
    SELECT event_id, seq, CASE WHEN min(donor_sec) = max(donor_sec) THEN 1 ELSE stddev_pop(donor_sec) END AS scale
    FROM history
    GROUP BY event_id, seq
), live AS (
    SELECT * FROM legs WHERE is_live
), gaps AS (
    SELECT athlete_id, race_id, event_id, split_name, seq
    FROM (SELECT DISTINCT athlete_id, race_id, event_id, reached FROM live)
    JOIN checkpoints USING (event_id)
    ANTI JOIN live USING (athlete_id, race_id, event_id, seq)
    WHERE seq BETWEEN 2 AND reached
), nearest AS (
    SELECT athlete_id, race_id, event_id, donor_id, donor_race_id,
           sqrt(sum(pow((leg_sec - donor_sec) / scale, 2))) AS distance
    FROM live SEMI JOIN gaps USING (athlete_id, race_id, event_id)
    JOIN history USING (event_id, seq)
    JOIN scales USING (event_id, seq)
    GROUP BY athlete_id, race_id, event_id, donor_id, donor_race_id
    QUALIFY row_number() OVER (PARTITION BY athlete_id, race_id, event_id
                               ORDER BY round(distance, 9), donor_id, donor_race_id) <= 5
)
SELECT athlete_id, race_id, event_id, split_name, count(donor_sec)::INT AS n_donors,
       coalesce(avg(donor_sec) FILTER (round(distance, 9) = 0),
                sum(donor_sec / nullif(distance, 0)) / sum(1 / nullif(distance, 0))) AS imputed_sec
FROM gaps
LEFT JOIN nearest USING (athlete_id, race_id, event_id)
LEFT JOIN history USING (donor_id, donor_race_id, event_id, seq)
GROUP BY ALL
