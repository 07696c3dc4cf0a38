-- uses: read_issue_records
SELECT file_name, pos, inner_pos, race_id, issue_id, athlete_id, issue_type, event_id, logged_at
FROM read_issue_records r
WHERE issue_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM issues i
    WHERE i.race_id = r.race_id AND i.issue_id = r.issue_id AND i.athlete_id IS NOT DISTINCT FROM r.athlete_id)
QUALIFY row_number() OVER (PARTITION BY race_id, issue_id, athlete_id ORDER BY file_name, pos, inner_pos) = 1
