-- uses: current_passings, winning_corrections
SELECT athlete_id, race_id, event_id, split_name, p.time_ms AS old_time_ms, coalesce(w.time_ms, p.time_ms) AS time_ms,
       issue_no,
       CASE WHEN issue_no IS NULL THEN 'kept' WHEN passing_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM current_passings p FULL JOIN winning_corrections w USING (athlete_id, race_id, event_id, split_name)
