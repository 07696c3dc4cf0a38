-- uses: correction_lines, distinct_entries, current_passings
WITH wanted AS (
    SELECT race_id, athlete_id, split_name, count(*) AS n_lines, arg_max(split_time_ms, line_no) AS new_time_ms
    FROM correction_lines
    GROUP BY ALL
), candidates AS (
    SELECT race_id, athlete_id, split_name, count(*) AS n, CASE WHEN count(*) = 1 THEN min(event_id) END AS event_id
    FROM distinct_entries JOIN course_splits USING (event_id)
    GROUP BY race_id, athlete_id, split_name
)
SELECT race_id, athlete_id, split_name, event_id, n_lines, time_ms AS old_time_ms, new_time_ms,
       CASE WHEN n IS NULL THEN 'unmatched' WHEN n > 1 THEN 'ambiguous'
            WHEN passing_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM wanted
LEFT JOIN candidates USING (race_id, athlete_id, split_name)
LEFT JOIN current_passings USING (race_id, athlete_id, event_id, split_name)
