WITH changes AS (
    SELECT DISTINCT athlete_id, race_id, event_id, logged_at, issue_no, event_pos,
           unnest(['category', 'entry_status', 'team', 'wave']) AS field_name,
           unnest([category, entry_status, team, wave]) AS field_value
    FROM issue_events JOIN issues USING (issue_no)
    WHERE athlete_id IS NOT NULL AND event_id IS NOT NULL AND logged_at IS NOT NULL
), real_changes AS (
    SELECT * FROM changes
    WHERE field_value IS NOT NULL
    QUALIFY field_value IS DISTINCT FROM lag(field_value) OVER (
        PARTITION BY athlete_id, race_id, event_id, field_name ORDER BY logged_at, issue_no, event_pos)
)
SELECT athlete_id, race_id, event_id, field_name, row_number() OVER history::INT AS version_no, field_value, issue_no,
       logged_at AS valid_from, lead(logged_at) OVER history AS valid_to
FROM real_changes
WINDOW history AS (PARTITION BY athlete_id, race_id, event_id, field_name ORDER BY logged_at, issue_no, event_pos)
