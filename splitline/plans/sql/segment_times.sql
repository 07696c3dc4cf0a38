-- uses: current_passings
SELECT athlete_id, race_id, event_id, split_name, passing_id,
       net_time_ms / 1000 AS net_time_sec,
       row_number() OVER in_time = 1 AS first_split,
       lag(split_name) OVER in_time AS prev_split,
       lag(net_time_ms) OVER in_time / 1000 AS prev_net_time_sec,
       CASE WHEN split_name = 'Salida' THEN 0
            WHEN row_number() OVER in_time = 1 THEN net_time_ms / 1000
            ELSE (net_time_ms - lag(net_time_ms) OVER in_time) / 1000 END AS time_split_sec
FROM current_passings
WINDOW in_time AS (PARTITION BY athlete_id, race_id, event_id
                   ORDER BY net_time_ms NULLS LAST, distance_m NULLS LAST, split_name)
