SELECT table_name, rows_read,
       rows_read - keyed AS null_key_rows,
       keyed - firsts AS repeat_rows,
       firsts - rows_written AS out_of_range_rows,
       rows_written, column_count
FROM (
    SELECT 'dim_equipment' AS table_name, 7 AS column_count, count(*) AS rows_read,
           count(*) FILTER (regexp_matches(sku_id, '[^\pZ\t-\r\x85]')) AS keyed,
           (SELECT count(*) FROM first_equipment) AS firsts,
           (SELECT count(*) FROM clean_equipment) AS rows_written
    FROM dim_equipment
    UNION ALL
    SELECT 'dim_location', 2, count(*),
           count(*) FILTER (regexp_matches(location_id, '[^\pZ\t-\r\x85]')),
           (SELECT count(*) FROM first_location), (SELECT count(*) FROM clean_location)
    FROM dim_location
    UNION ALL
    SELECT 'fact_demand_weekly', 13, count(*),
           count(week_start_date) FILTER (regexp_matches(sku_id, '[^\pZ\t-\r\x85]')
                                          AND regexp_matches(location_id, '[^\pZ\t-\r\x85]')),
           (SELECT count(*) FROM first_demand), (SELECT count(*) FROM clean_demand)
    FROM fact_demand_weekly
    UNION ALL
    SELECT 'inventory_snapshot', 3, count(*),
           count(*) FILTER (regexp_matches(sku_id, '[^\pZ\t-\r\x85]')
                            AND regexp_matches(location_id, '[^\pZ\t-\r\x85]')),
           (SELECT count(*) FROM first_inventory), (SELECT count(*) FROM clean_inventory)
    FROM inventory_snapshot
)
