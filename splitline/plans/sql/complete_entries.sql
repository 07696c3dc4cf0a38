-- The half-marathon and marathon entries with no split reported missing.
SELECT DISTINCT athlete_id, race_id, event_id, event_std
FROM entries
WHERE splits_missing = 0 AND max_consecutive_splits_missing = 0 AND event_std IN ('media', 'maraton')
