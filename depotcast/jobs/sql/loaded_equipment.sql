-- The catalog rows that the star schema accepts.
SELECT * FROM clean_equipment WHERE COLUMNS(*) IS NOT NULL
