-- uses: holdout_imputations
WITH points AS (
    SELECT athlete_id, race_id, event_id, split_name, unnest(['seconds', 'minutes']) AS unit,
           unnest([true_sec, true_sec / 60]) AS true_value, unnest([imputed_sec, imputed_sec / 60]) AS imputed_value
    FROM holdout_imputations
    WHERE imputed_sec IS NOT NULL
)
SELECT *, CASE unit WHEN 'minutes' THEN 0 ELSE min(true_value) OVER chart END AS line_from,
       max(true_value) OVER chart AS line_to
FROM points
WINDOW chart AS (PARTITION BY race_id, unit)
