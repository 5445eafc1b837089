SELECT 'dim_equipment' AS table_name, (SELECT count(*) FROM dim_equipment) AS row_count
UNION ALL VALUES
    ('dim_location', (SELECT count(*) FROM dim_location)),
    ('fact_demand_weekly', (SELECT count(*) FROM fact_demand_weekly)),
    ('inventory_snapshot', (SELECT count(*) FROM inventory_snapshot))
