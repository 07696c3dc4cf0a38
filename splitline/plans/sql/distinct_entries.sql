-- Each entry once.
SELECT DISTINCT * FROM entries
