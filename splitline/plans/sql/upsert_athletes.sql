-- uses: current_athletes, read_athlete_records
WITH newest AS (
    SELECT r.*, modified_at FROM read_athlete_records r JOIN athlete_files USING (file_name)
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY modified_at DESC, file_name, pos) = 1
), effective AS (
    SELECT n.* FROM newest n LEFT JOIN current_athletes USING (athlete_id)
    WHERE loaded_at IS NULL OR modified_at > loaded_at
)
SELECT athlete_id, coalesce(s.first_name, t.first_name) AS first_name, coalesce(s.surname, t.surname) AS surname,
       coalesce(s.gender, t.gender) AS gender, coalesce(s.nationality, t.nationality) AS nationality,
       coalesce(s.club, t.club) AS club, coalesce(s.birthdate, t.born_on) AS birthdate,
       coalesce(s.modified_at, t.loaded_at) AS loaded_at,
       CASE WHEN t.loaded_at IS NULL THEN 'inserted' WHEN s.modified_at IS NULL THEN 'kept' ELSE 'refreshed'
       END AS outcome
FROM current_athletes t FULL JOIN effective s USING (athlete_id)
