-- The times set by hand for a named athlete and event, numbered per checkpoint in the order logged.
SELECT athlete_id, race_id, event_id, split_name, issue_no, time_ms,
       row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split_name
                          ORDER BY logged_at NULLS FIRST, issue_no, event_pos) AS attempt_no
FROM (SELECT DISTINCT * FROM issue_times) JOIN (SELECT DISTINCT * FROM issues) USING (issue_no)
WHERE time_ms IS NOT NULL AND athlete_id IS NOT NULL AND event_id IS NOT NULL
