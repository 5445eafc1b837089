-- The first row of every demand key, stripped and labelled but not yet range-checked.
SELECT * REPLACE (
    coalesce(production_type, 'No Active Production') AS production_type,
    coalesce(production_size, 'No Active Production') AS production_size
)
FROM (
    SELECT line_no,
           nullif(regexp_replace(sku_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS sku_id,
           nullif(regexp_replace(location_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location_id,
           week_start_date,
           nullif(regexp_replace(production_type,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS production_type,
           nullif(regexp_replace(production_size,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS production_size,
           production_count,
           nullif(regexp_replace(season,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS season,
           units_requested
    FROM fact_demand_weekly
)
WHERE sku_id IS NOT NULL AND location_id IS NOT NULL AND week_start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_id, location_id, week_start_date ORDER BY line_no) = 1
