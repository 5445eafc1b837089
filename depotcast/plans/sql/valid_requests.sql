-- Each request that names a series, a time and a quantity, once.
SELECT DISTINCT * FROM (
    SELECT request_id,
           nullif(regexp_replace(sku_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS sku_id,
           nullif(regexp_replace(location_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location_id,
           date_trunc('week', requested_at)::DATE AS week_start_date,
           received_at > requested_at + INTERVAL 14 DAY AS is_late,
           units
    FROM rental_requests
)
WHERE sku_id IS NOT NULL AND location_id IS NOT NULL AND week_start_date IS NOT NULL AND units >= 0
