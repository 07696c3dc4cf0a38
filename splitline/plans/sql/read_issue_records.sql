-- uses: export_records
WITH typed AS (
    SELECT *, [CASE WHEN json_type(doc, k) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> k END
               FOR k IN ['id', 'type', 'athlete_id', 'collection', 'event', 'time']] AS texts
    FROM export_records
    WHERE kind = 'issues'
)
SELECT file_name, pos, inner_pos, race_id, texts[1] AS issue_id, texts[2] AS issue_type, texts[3] AS athlete_id,
       texts[4] AS collection_name,
       CASE WHEN json_type(doc, 'event') IN ('ARRAY', 'OBJECT') THEN doc ->> 'event' ELSE texts[5] END AS event_id,
       CASE WHEN regexp_full_match(texts[6], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z')
            THEN try_cast(texts[6] AS TIMESTAMPTZ) END AS logged_at,
       CASE WHEN json_type(doc, 'priority') LIKE '%BIGINT' THEN try_cast(doc ->> 'priority' AS INT) END AS priority,
       doc::VARCHAR AS record_json
FROM typed
