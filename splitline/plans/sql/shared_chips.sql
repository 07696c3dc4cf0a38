WITH holders AS (
    SELECT DISTINCT race_id, trim(unnest(chips), ' ') AS chip, athlete_id FROM entries
)
SELECT *, count(*) OVER (PARTITION BY race_id, chip) AS n_holders
FROM holders
WHERE chip <> ''
QUALIFY n_holders >= 2
