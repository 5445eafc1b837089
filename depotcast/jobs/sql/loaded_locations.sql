-- The locations that the star schema accepts.
SELECT * FROM clean_location WHERE location_name IS NOT NULL
