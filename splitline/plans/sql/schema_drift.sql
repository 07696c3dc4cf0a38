-- uses: json_path_profile
WITH races AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS n_races FROM (SELECT DISTINCT race_id, kind FROM json_path_profile)
), norms AS (
    SELECT kind, path, first(json_types ORDER BY n DESC, json_types) AS usual_types, sum(n)::BIGINT AS n_races_with_path
    FROM (SELECT kind, path, json_types, count(*) AS n FROM json_path_profile GROUP BY ALL)
    GROUP BY ALL
)
SELECT race_id, kind, path,
       CASE WHEN 2 * n_races_with_path <= n_races THEN CASE WHEN json_types IS NOT NULL THEN 'rare' END
            WHEN json_types IS NULL THEN 'missing'
            WHEN [t FOR t IN string_split(json_types, ',') IF t <> 'null']
                 <> [t FOR t IN string_split(usual_types, ',') IF t <> 'null'] THEN 'retyped' END AS drift,
       json_types, usual_types, n_races_with_path, n_races
FROM races JOIN norms USING (kind) LEFT JOIN json_path_profile USING (race_id, kind, path)
WHERE drift IS NOT NULL
