-- uses: read_athlete_records, read_issue_records
WITH documents AS (
    SELECT athlete_id, file_name, pos, record_json FROM read_athlete_records
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY file_name, pos) = 1
)
SELECT athlete_id, d.file_name, d.pos, count(i.race_id) AS n_issues, count(DISTINCT i.race_id) AS n_issue_races,
       d.record_json AS athlete_json,
       concat('[', string_agg(i.record_json, ',' ORDER BY i.file_name, i.pos, i.inner_pos), ']') AS issues_json
FROM documents d LEFT JOIN read_issue_records i USING (athlete_id)
GROUP BY ALL
