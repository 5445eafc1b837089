SELECT table_name, 'not_null' AS constraint_type, column_name, missing_count AS violations
FROM missing_per_column
WHERE column_name NOT IN ('line_no', 'production_type', 'production_size')
UNION ALL
SELECT 'dim_equipment', 'primary_key', 'sku_id', count(sku_id) - count(DISTINCT sku_id)
FROM dim_equipment
UNION ALL
SELECT 'dim_location', 'primary_key', 'location_id',
       count(location_id) - count(DISTINCT location_id)
FROM dim_location
UNION ALL
SELECT 'fact_demand_weekly', 'primary_key', 'sku_id,location_id,week_start_date',
       count(*) - count(DISTINCT row(sku_id, location_id, week_start_date))
FROM fact_demand_weekly
WHERE sku_id IS NOT NULL AND location_id IS NOT NULL AND week_start_date IS NOT NULL
UNION ALL
SELECT 'inventory_snapshot', 'primary_key', 'sku_id,location_id',
       count(*) - count(DISTINCT row(sku_id, location_id))
FROM inventory_snapshot
WHERE sku_id IS NOT NULL AND location_id IS NOT NULL
UNION ALL
SELECT 'fact_demand_weekly', 'foreign_key', 'sku_id', count(sku_id)
FROM fact_demand_weekly ANTI JOIN dim_equipment USING (sku_id)
UNION ALL
SELECT 'fact_demand_weekly', 'foreign_key', 'location_id', count(location_id)
FROM fact_demand_weekly ANTI JOIN dim_location USING (location_id)
UNION ALL
SELECT 'inventory_snapshot', 'foreign_key', 'sku_id', count(sku_id)
FROM inventory_snapshot ANTI JOIN dim_equipment USING (sku_id)
UNION ALL
SELECT 'inventory_snapshot', 'foreign_key', 'location_id', count(location_id)
FROM inventory_snapshot ANTI JOIN dim_location USING (location_id)
