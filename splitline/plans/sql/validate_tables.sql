SELECT 'passing_surplus' AS check_name, count(*) AS n_rows,
       count(*) - count(DISTINCT (athlete_id, race_id, event_id, split_name)) AS n_failed
FROM passings
UNION ALL SELECT 'passing_untimed', count(*), count(*) - count(net_time_ms) FROM passings
UNION ALL SELECT 'passing_without_entry', count(*),
                 (SELECT count(*) FROM passings ANTI JOIN entries USING (athlete_id, race_id, event_id)) FROM passings
UNION ALL SELECT 'passing_off_course', count(*),
                 (SELECT count(*) FROM passings ANTI JOIN course_splits USING (event_id, split_name)) FROM passings
UNION ALL SELECT 'entry_surplus', count(*), count(*) - count(DISTINCT (athlete_id, race_id, event_id)) FROM entries
UNION ALL SELECT 'entry_without_athlete', count(*),
                 (SELECT count(*) FROM entries ANTI JOIN athletes USING (athlete_id)) FROM entries
UNION ALL SELECT 'athlete_surplus', count(*), count(*) - count(DISTINCT athlete_id) FROM athletes
UNION ALL SELECT 'bad_birthdate', count(*),
                 count(birthdate) - count(try_cast(birthdate AS DATE))
                     FILTER (regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2}') AND birthdate >= '0001') FROM athletes
UNION ALL SELECT 'issue_without_athlete', count(*),
                 (SELECT count(*) FROM issues ANTI JOIN athletes USING (athlete_id)) FROM issues
UNION ALL SELECT 'data_without_issue', count(*),
                 (SELECT count(*) FROM issue_data ANTI JOIN issues USING (issue_no)) FROM issue_data
UNION ALL SELECT 'event_without_issue', count(*),
                 (SELECT count(*) FROM issue_events ANTI JOIN issues USING (issue_no)) FROM issue_events
UNION ALL SELECT 'time_without_issue', count(*),
                 (SELECT count(*) FROM issue_times ANTI JOIN issues USING (issue_no)) FROM issue_times
