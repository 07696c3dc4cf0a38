-- The valid lines of the CSV logs, with their place.
WITH log_lines AS (
    SELECT file_name, unnest(pieces) AS line, unnest(range(len(pieces))) AS line_no
    FROM (SELECT file_name, regexp_split_to_array(file_text, '\r?\n') AS pieces
          FROM correction_files WHERE suffix(file_name, '_splits.csv'))
), split_up AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM log_lines
    WHERE line_no > 0
)
SELECT file_name, line_no, file_name[:-12] AS race_id, try_cast(fields[1] AS BIGINT) AS split_time_ms,
       nullif(fields[2], '') AS issue_id, fields[3] AS athlete_id, nullif(fields[4], '') AS event_name,
       fields[5] AS split_name
FROM split_up
WHERE len(fields) = 5 AND regexp_full_match(fields[1], '-?[0-9]+') AND split_time_ms IS NOT NULL
  AND athlete_id <> '' AND split_name <> ''
