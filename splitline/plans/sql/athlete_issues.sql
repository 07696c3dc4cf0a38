-- uses: read_athlete_records, read_issue_records
SELECT athlete_id, race_id, file_name, pos, inner_pos, record_json
FROM read_issue_records SEMI JOIN read_athlete_records USING (athlete_id)
