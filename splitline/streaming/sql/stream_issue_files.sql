-- uses: read_issue_records
SELECT race_id, coalesce(issue_type, 'unknown') AS issue_type, count(*) AS n_issues,
       count(DISTINCT file_name) AS n_files,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM read_issue_records
GROUP BY ALL
