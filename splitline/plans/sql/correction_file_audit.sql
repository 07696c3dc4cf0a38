-- uses: correction_lines
WITH logs AS (
    SELECT * FROM correction_files WHERE suffix(file_name, '_splits.csv')
), entered AS (
    SELECT * FROM correction_lines SEMI JOIN entries USING (race_id, athlete_id)
)
SELECT file_name, file_name[:-12] AS race_id,
       (SELECT count(*) FROM correction_lines l WHERE l.file_name = f.file_name) AS n_lines,
       (SELECT count(DISTINCT athlete_id) FROM correction_lines l WHERE l.file_name = f.file_name) AS n_athletes,
       (SELECT count(DISTINCT athlete_id) FROM entered l WHERE l.file_name = f.file_name) AS n_entered,
       (SELECT count(*) FROM logs o WHERE o.file_text = f.file_text AND o.file_name <> f.file_name) AS n_copies,
       (SELECT min(o.file_name) FROM logs o WHERE o.file_text = f.file_text AND o.file_name <> f.file_name) AS same_as
FROM logs f
