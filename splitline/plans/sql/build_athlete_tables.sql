-- uses: read_athlete_records
WITH first_records AS (
    SELECT athlete_id, race_id, record_json -> '$.events[*]' AS events
    FROM read_athlete_records
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, athlete_id ORDER BY file_name, pos) = 1
), first_events AS (
    SELECT athlete_id, race_id, e ->> 'event' AS event_id, e -> 'times' AS times,
           CASE WHEN json_type(e, 'event_std') = 'VARCHAR' THEN e ->> 'event_std' END AS event_std
    FROM (SELECT *, unnest(events) AS e, unnest(range(len(events))) AS event_pos FROM first_records)
    WHERE json_type(e, 'event') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY race_id, athlete_id, event_id ORDER BY event_pos) = 1
), typed AS (
    SELECT *,
           [CASE WHEN json_type(r, p) LIKE '%BIGINT' THEN try_cast(r ->> p AS BIGINT) END
            FOR p IN ['/netTime', '/time', '/originalTime', '/offset',
                      '/raw/backupOffset', '/raw/times/official', '/raw/times/real']] AS ms,
           [CASE WHEN regexp_full_match(r ->> p, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z')
                 THEN try_cast(r ->> p AS TIMESTAMPTZ) END
            FOR p IN ['/rawTime', '/raw/rawTime', '/raw/originalTime', '/raw/times/rawTime']] AS instants
    FROM (SELECT *, unnest(json_keys(times)) AS split_name, unnest(times -> '$.*') AS r FROM first_events)
)
SELECT athlete_id, race_id, event_id, split_name, event_std,
       CASE WHEN json_type(r, 'distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (r ->> 'distance')::DOUBLE
       END AS distance_m,
       ms[1] AS net_time_ms, ms[2] AS time_ms, ms[3] AS original_time_ms, ms[4] AS offset_ms, instants[1] AS raw_time,
       ms[5] AS raw_backup_offset_ms, instants[2] AS raw_raw_time, instants[3] AS raw_original_time,
       ms[6] AS raw_times_official_ms, ms[7] AS raw_times_real_ms, instants[4] AS raw_times_raw_time
FROM typed
