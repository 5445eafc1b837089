SELECT table_name, measure, amount FROM (
    SELECT 'dim_equipment' AS table_name,
           count(DISTINCT sku_id) AS skus,
           count(DISTINCT equipment_category) AS categories,
           count(*) FILTER (unit_cost <= 0) AS bad_cost,
           count(*) FILTER (lead_time_days <= 0) AS bad_lead_time
    FROM dim_equipment
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, count(DISTINCT location_id) AS locations FROM dim_location
    UNION ALL BY NAME
    SELECT 'inventory_snapshot' AS table_name, count(*) FILTER (on_hand_qty <= 0) AS bad_stock
    FROM inventory_snapshot
    UNION ALL BY NAME
    SELECT 'fact_demand_weekly' AS table_name, weeks, non_monday_weeks FROM date_coverage
    UNION ALL BY NAME
    SELECT 'fact_demand_weekly' AS table_name,
           count(DISTINCT sku_id) AS skus,
           count(DISTINCT location_id) AS locations,
           count(*) FILTER (units_requested < 0) AS negative_units,
           count(*) FILTER (production_count < 0) AS negative_count,
           count(*) FILTER (production_type IS NULL AND production_count IS DISTINCT FROM 0)
               AS unexplained_nulls
    FROM fact_demand_weekly
) UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL SELECT table_name, 'rows', row_count FROM table_row_counts
UNION ALL SELECT table_name, 'repeated_keys', repeated_keys FROM duplicate_count
UNION ALL
SELECT table_name, 'null_cells', sum(missing_count)::BIGINT FROM missing_per_column GROUP BY 1
UNION ALL
SELECT table_name, 'expected_rows', expected_rows FROM panel_completeness
WHERE table_name = 'fact_demand_weekly'
UNION ALL
SELECT table_name, 'shortfall', shortfall FROM panel_completeness
WHERE table_name = 'inventory_snapshot'
