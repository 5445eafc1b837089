-- Null or NaN values in every column of the raw tables, zeros included.
SELECT * FROM (
    SELECT 'dim_equipment' AS table_name, count(*) - count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (
            nullif(unit_cost::VARCHAR, 'nan') AS unit_cost,
            nullif(popularity_factor::VARCHAR, 'nan') AS popularity_factor
        )
        FROM dim_equipment
    )
    UNION ALL BY NAME
    SELECT 'dim_location' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_location
    UNION ALL BY NAME
    SELECT 'fact_demand_weekly' AS table_name, count(*) - count(COLUMNS(*)) FROM fact_demand_weekly
    UNION ALL BY NAME
    SELECT 'inventory_snapshot' AS table_name, count(*) - count(COLUMNS(*)) FROM inventory_snapshot
) UNPIVOT (missing_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
