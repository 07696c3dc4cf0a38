-- The last usable time set by hand per entry and checkpoint.
SELECT athlete_id, race_id, event_id, split_name, issue_no, time_ms
FROM issue_times
JOIN issues USING (issue_no)
SEMI JOIN entries USING (athlete_id, race_id, event_id)
SEMI JOIN course_splits USING (event_id, split_name)
WHERE time_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split_name
                           ORDER BY logged_at DESC NULLS LAST, issue_no DESC, event_pos DESC) = 1
