-- uses: time_attempts, current_passings
SELECT athlete_id, race_id, event_id, split_name, issue_no, a.time_ms AS corrected_ms,
       passing_id, p.time_ms AS read_ms, a.time_ms - p.time_ms AS shift_ms
FROM time_attempts a LEFT JOIN current_passings p USING (athlete_id, race_id, event_id, split_name)
QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY athlete_id, race_id, event_id, split_name)
