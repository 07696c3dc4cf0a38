-- uses: segment_times, distinct_entries
WITH study_columns AS (
    SELECT event_id, split_name, count(*) OVER (PARTITION BY event_id) AS width,
           row_number() OVER (PARTITION BY event_id ORDER BY distance_m, split_name) - 1 AS place
    FROM course_splits
    WHERE split_name <> 'Salida'
), scaled AS (
    SELECT athlete_id, race_id, event_id, split_name, width, place, time_split_sec AS sec,
           concat_ws('|', athlete_id, race_id, event_id) AS key_text,
           if(min(sec) OVER same = max(sec) OVER same, 0, (sec - avg(sec) OVER same) / stddev_pop(sec) OVER same) AS z
    FROM segment_times
    JOIN distinct_entries USING (athlete_id, race_id, event_id)
    JOIN study_columns USING (event_id, split_name)
    WHERE splits_missing = 0 AND max_consecutive_splits_missing = 0 AND time_split_sec IS NOT NULL AND width >= 2
    WINDOW same AS (PARTITION BY race_id, event_id, split_name)
    QUALIFY count(*) OVER (PARTITION BY athlete_id, race_id, event_id) = width
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY race_id, event_id, split_name) AS n_rows,
           row_number() OVER (PARTITION BY race_id, event_id, split_name ORDER BY md5('42|row|' || key_text))
               <= greatest(1, floor(0.05::DOUBLE * n_rows))
               AND place = ('0x' || left(md5('42|col|' || key_text), 15))::BIGINT % width AS is_hidden
    FROM scaled
), visible AS (
    SELECT * FROM cells WHERE NOT is_hidden
), distances AS (
    SELECT h.athlete_id, race_id, event_id, h.split_name, h.sec, donor.athlete_id AS donor_id, donor.sec AS donor_sec,
           sqrt(any_value(h.width) / count(*) * sum((own.z - other.z) * (own.z - other.z))) AS distance
    FROM cells h
    JOIN visible own USING (race_id, event_id)
    JOIN visible other USING (race_id, event_id)
    JOIN visible donor USING (race_id, event_id)
    WHERE h.is_hidden AND own.athlete_id = h.athlete_id AND other.place = own.place
      AND donor.athlete_id = other.athlete_id AND donor.place = h.place
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY round(distance, 9), donor_id) AS no
    FROM distances
), means AS (
    SELECT athlete_id, race_id, event_id, split_name, sec, k, avg(donor_sec) AS plain,
           coalesce(avg(donor_sec) FILTER (round(distance, 9) = 0),
                    sum(donor_sec / nullif(distance, 0)) / sum(1 / nullif(distance, 0))) AS weighted
    FROM ranked JOIN (VALUES (3), (5), (7), (10), (15)) counts (k) ON no <= k
    GROUP BY ALL
), errors AS (
    SELECT *, unnest(['uniform', 'distance']) AS weights, abs(unnest([plain, weighted]) - sec) AS error_sec FROM means
), scores AS (
    SELECT race_id, event_id, k, weights, round(avg(error_sec), 6) AS pool_mae_sec FROM errors GROUP BY ALL
), winners AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY race_id, event_id ORDER BY pool_mae_sec, k, weights <> 'uniform') = 1
)
SELECT race_id, event_id, split_name, n_rows, k AS best_k, weights AS best_weights,
       count(error_sec) AS n_hidden, round(avg(error_sec), 6) AS mae_sec, pool_mae_sec
FROM (SELECT DISTINCT race_id, event_id, split_name, n_rows FROM cells)
JOIN winners USING (race_id, event_id)
LEFT JOIN errors USING (race_id, event_id, split_name, k, weights)
GROUP BY ALL
