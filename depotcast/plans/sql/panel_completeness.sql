SELECT *, expected_rows - row_count AS shortfall, expected_rows = row_count AS is_complete
FROM (
    SELECT table_name, row_count,
           weeks * (SELECT count(DISTINCT sku_id) FROM dim_equipment)
                 * (SELECT count(DISTINCT location_id) FROM dim_location) AS expected_rows
    FROM table_row_counts
    JOIN (VALUES ('fact_demand_weekly', 130), ('inventory_snapshot', 1))
        AS sizes (table_name, weeks) USING (table_name)
)
