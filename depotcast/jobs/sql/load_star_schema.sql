WITH facts AS (
    SELECT 'fact_demand_weekly' AS table_name, sku_id, location_id, season IS NULL AS has_null
    FROM clean_demand
    UNION ALL SELECT 'inventory_snapshot', sku_id, location_id, false FROM clean_inventory
    UNION ALL SELECT 'forecast_results', sku_id, location_id, false FROM backtest_predictions
    UNION ALL
    SELECT 'inventory_recommendations', sku_id, location_id, false FROM inventory_recommendations
), offered AS (
    SELECT table_name, has_null,
           sku_id IN (SELECT sku_id FROM loaded_equipment)
               AND location_id IN (SELECT location_id FROM loaded_locations) AS resolves
    FROM facts
    UNION ALL
    SELECT 'dim_equipment', sku_id NOT IN (SELECT sku_id FROM loaded_equipment), true
    FROM clean_equipment
    UNION ALL SELECT 'dim_location', location_name IS NULL, true FROM clean_location
)
SELECT table_name, count(has_null) AS rows_offered,
       count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (NOT has_null AND NOT resolves) AS orphan_rows,
       count(*) FILTER (NOT has_null AND resolves) AS rows_loaded
FROM unnest(['dim_equipment', 'dim_location', 'fact_demand_weekly', 'inventory_snapshot',
             'forecast_results', 'inventory_recommendations']) AS star (table_name)
LEFT JOIN offered USING (table_name)
GROUP BY table_name
