-- uses: entry_checkpoints
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY race_id, event_id, split_name ORDER BY net_time_ms)::INT AS place,
           count(*) OVER (PARTITION BY race_id, event_id, split_name) AS n_timed
    FROM entry_checkpoints
    WHERE split_name <> 'Salida' AND net_time_ms > 0
)
SELECT athlete_id, race_id, event_id, split_name, net_time_ms, place, n_timed,
       lag(place) OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY seq) - place AS places_gained
FROM placed
