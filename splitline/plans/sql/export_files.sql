-- The athlete and issue exports, with the text of those that are one JSON array.
WITH named AS (
    SELECT 'athletes' AS kind, * FROM athlete_files WHERE suffix(file_name, '.athletes.json')
    UNION ALL BY NAME SELECT 'issues' AS kind, * FROM issue_files WHERE suffix(file_name, '.issues.json')
)
SELECT kind, file_name, modified_at, split_part(file_name, '.', 1) AS race_id,
       CASE WHEN json_type(try_cast(file_text AS JSON)) = 'ARRAY' THEN try_cast(file_text AS JSON) END AS items
FROM named
