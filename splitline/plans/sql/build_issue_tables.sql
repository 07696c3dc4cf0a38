-- uses: exported_entry_changes
WITH typed AS (
    SELECT *,
           [CASE WHEN json_type(e, p) = 'VARCHAR' THEN e ->> p END
            FOR p IN ['/category', '/status', '/team', '/gunTimeModeConfig/wave', '/gunTime']] AS texts,
           [i ->> '$' FOR i IN json_extract(e, '$.chip[*]')
            IF json_type(i) IN ('VARCHAR', 'BIGINT', 'UBIGINT')] AS chip_list,
           [i ->> '$' FOR i IN json_extract(e, '$.team_type[*]')
            IF json_type(i) IN ('VARCHAR', 'BIGINT', 'UBIGINT')] AS type_list
    FROM exported_entry_changes
)
SELECT file_name, pos, inner_pos, event_pos, race_id, athlete_id,
       texts[1] AS category, texts[2] AS entry_status, texts[3] AS team, texts[4] AS wave,
       CASE WHEN regexp_full_match(texts[5], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z')
            THEN try_cast(texts[5] AS TIMESTAMPTZ) END AS gun_time,
       CASE WHEN json_type(e, 'auto_chip') = 'BOOLEAN' THEN (e ->> 'auto_chip') = 'true' END AS auto_chip,
       CASE WHEN json_type(e, 'chip') = 'ARRAY' THEN coalesce(array_to_string(chip_list, ','), '') END AS chips,
       CASE WHEN json_type(e, 'team_type') = 'ARRAY' THEN coalesce(array_to_string(type_list, ','), '')
       END AS team_types,
       coalesce(len(json_keys(e, 'attributes')), 0)::INT AS n_attributes,
       coalesce(len(json_keys(e, 'times')), 0)::INT AS n_times
FROM typed
