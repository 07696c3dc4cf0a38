-- uses: current_passings, distinct_entries
WITH measured AS (
    SELECT race_id, event_id, split_name, athlete_id,
           (epoch_ms(raw_time) - epoch_ms(gun_time) - time_ms) / 1000 AS off_gun_sec,
           (epoch_ms(raw_time) - epoch_ms(received_at)) / 1000 AS after_arrival_sec,
           abs(off_gun_sec) > 5 OR after_arrival_sec > 5 AS is_faulty
    FROM current_passings LEFT JOIN distinct_entries USING (athlete_id, race_id, event_id)
    WHERE raw_time IS NOT NULL
)
SELECT * EXCLUDE (is_faulty),
       count(*) FILTER (is_faulty) OVER mat AS n_mat_faults, count(*) OVER mat AS n_mat_readings
FROM measured
WINDOW mat AS (PARTITION BY race_id, event_id, split_name)
QUALIFY is_faulty
