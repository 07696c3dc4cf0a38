-- uses: export_files, export_records
SELECT race_id,
       count(items) FILTER (kind = 'athletes') AS n_athlete_files,
       count(items) FILTER (kind = 'issues') AS n_issue_files,
       count(*) - count(items) AS n_bad_files,
       coalesce(sum(n) FILTER (kind = 'athletes'), 0)::BIGINT AS n_athletes,
       coalesce(sum(n) FILTER (kind = 'issues'), 0)::BIGINT AS n_issues,
       CASE WHEN n_athlete_files > 0 AND n_issue_files > 0 THEN 'both' WHEN n_athlete_files > 0 THEN 'athletes_only'
            WHEN n_issue_files > 0 THEN 'issues_only' ELSE 'none' END AS pairing
FROM export_files
LEFT JOIN (SELECT kind, file_name, count(*) AS n FROM export_records GROUP BY ALL) USING (kind, file_name)
GROUP BY race_id
