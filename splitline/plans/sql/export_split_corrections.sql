-- uses: exported_entry_changes
SELECT race_id, try_cast(t ->> 'time' AS BIGINT) AS split_time_ms, nullif(issue_id, '') AS issue_id,
       nullif(athlete_id, '') AS athlete_id, '*' AS event_name, split_name
FROM (SELECT *, unnest(json_keys(e, 'times')) AS split_name, unnest(e -> '$.times.*') AS t FROM exported_entry_changes)
WHERE json_type(t, 'time') LIKE '%BIGINT' AND split_time_ms IS NOT NULL
