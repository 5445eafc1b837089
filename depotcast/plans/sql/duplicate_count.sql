SELECT 'dim_equipment' AS table_name,
       count(*) - count(DISTINCT row(sku_id)) AS repeated_keys,
       count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (line_no)))) AS repeated_rows
FROM dim_equipment
UNION ALL
SELECT 'dim_location',
       count(*) - count(DISTINCT row(location_id)),
       count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (line_no))))
FROM dim_location
UNION ALL
SELECT 'fact_demand_weekly',
       count(*) - count(DISTINCT row(sku_id, location_id, week_start_date)),
       count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (line_no))))
FROM fact_demand_weekly
UNION ALL
SELECT 'inventory_snapshot',
       count(*) - count(DISTINCT row(sku_id, location_id)),
       count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (line_no))))
FROM inventory_snapshot
