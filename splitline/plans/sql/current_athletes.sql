-- Each athlete's latest details, with the birthdate also as a date.
SELECT *,
       CASE WHEN regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2}') AND birthdate >= '0001'
            THEN try_cast(birthdate AS DATE) END AS born_on
FROM athletes
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY loaded_at DESC) = 1
