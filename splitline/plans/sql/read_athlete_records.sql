-- uses: export_records
WITH typed AS (
    SELECT *, [CASE WHEN json_type(doc, k) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> k END
               FOR k IN ['id', 'name', 'surname', 'gender', 'nationality', 'club', 'birthdate']] AS texts
    FROM export_records
    WHERE kind = 'athletes'
)
SELECT file_name, pos, race_id, texts[1] AS athlete_id, texts[2] AS first_name, texts[3] AS surname,
       texts[4] AS gender, texts[5] AS nationality, texts[6] AS club,
       CASE WHEN regexp_full_match(texts[7], '\d{4}-\d{2}-\d{2}') AND texts[7] >= '0001'
            THEN try_cast(texts[7] AS DATE) END AS birthdate,
       CASE WHEN json_type(doc, 'events') = 'ARRAY' THEN json_array_length(doc, 'events') END::INT AS n_events,
       doc::VARCHAR AS record_json
FROM typed
