-- The stored row counts as edit 0; arg_max passes over null values.
-- uses: current_athletes
WITH edits AS (
    SELECT athlete_id, row_number() OVER (ORDER BY logged_at NULLS FIRST, issue_no) AS edit_no,
           first_name, surname, gender, nationality, club, birthdate
    FROM (SELECT DISTINCT * FROM issue_data) JOIN (SELECT DISTINCT * FROM issues) USING (issue_no)
    UNION ALL
    SELECT athlete_id, 0, first_name, surname, gender, nationality, club, birthdate FROM current_athletes
)
SELECT athlete_id, arg_max(first_name, edit_no) AS first_name, arg_max(surname, edit_no) AS surname,
       arg_max(gender, edit_no) AS gender, arg_max(nationality, edit_no) AS nationality,
       arg_max(club, edit_no) AS club, arg_max(birthdate, edit_no) AS birthdate, count(*) - 1 AS n_edits
FROM edits
GROUP BY athlete_id
HAVING min(edit_no) = 0
