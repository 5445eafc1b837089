-- The first row of every location, stripped.
SELECT * FROM (
    SELECT line_no,
           nullif(regexp_replace(location_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location_id,
           nullif(regexp_replace(location_name,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location_name
    FROM dim_location
)
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no) = 1
