-- uses: current_passings, distinct_entries
SELECT race_id, event_id, split_name,
       row_number() OVER (PARTITION BY race_id, event_id, split_name ORDER BY time_ms, athlete_id)::INT AS place,
       athlete_id, time_ms
FROM current_passings
JOIN distinct_entries USING (athlete_id, race_id, event_id)
JOIN course_splits USING (event_id, split_name)
WHERE time_ms > 0 AND split_name <> 'Salida' AND entry_status IS DISTINCT FROM 'disqualified'
QUALIFY place <= 10
