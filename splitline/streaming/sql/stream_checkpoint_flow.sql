WITH readings AS (
    SELECT DISTINCT passing_id, race_id, event_id, split_name,
           time_bucket(INTERVAL 5 MINUTES, raw_time) AS window_start,
           (epoch_us(received_at) - epoch_us(raw_time)) / 1e6 AS delay_sec
    FROM passings
    WHERE raw_time IS NOT NULL
)
SELECT race_id, event_id, split_name, window_start, count(*) AS n_readings,
       count(*) FILTER (delay_sec > 600) AS n_late, max(delay_sec) AS max_delay_sec
FROM readings
GROUP BY ALL
