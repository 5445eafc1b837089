WITH changes AS (
    SELECT * FROM (
        SELECT change_id, change_type, week_start_date, production_count, units_requested,
               nullif(regexp_replace(sku_id,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS sku_id,
               nullif(regexp_replace(location_id,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location_id,
               nullif(regexp_replace(production_type,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS production_type,
               nullif(regexp_replace(production_size,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS production_size,
               nullif(regexp_replace(season,
                   '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS season
        FROM demand_corrections
    )
    WHERE sku_id IS NOT NULL AND location_id IS NOT NULL AND week_start_date IS NOT NULL
      AND (change_type = 'delete'
           OR change_type = 'upsert' AND units_requested >= 0 AND production_count >= 0)
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, location_id, week_start_date ORDER BY change_id DESC) = 1
)
SELECT sku_id, location_id, week_start_date, production_type, production_size, production_count,
       season, units_requested, 'kept' AS origin
FROM clean_demand ANTI JOIN changes USING (sku_id, location_id, week_start_date)
UNION ALL
SELECT sku_id, location_id, week_start_date,
       coalesce(c.production_type, 'No Active Production'),
       coalesce(c.production_size, 'No Active Production'),
       c.production_count, c.season, c.units_requested,
       CASE WHEN d.units_requested IS NULL THEN 'inserted' ELSE 'updated' END
FROM changes AS c LEFT JOIN clean_demand AS d USING (sku_id, location_id, week_start_date)
WHERE change_type = 'upsert'
