SELECT table_name, column_name,
       count(line_no) AS rows_checked,
       count(line_no) FILTER (holds IS NOT TRUE) AS violations,
       min(line_no) FILTER (holds IS NOT TRUE) AS first_line_no,
       violations = 0 AS passed
FROM (
    VALUES ('dim_equipment', 'unit_cost'), ('dim_equipment', 'lead_time_days'),
           ('fact_demand_weekly', 'units_requested'), ('fact_demand_weekly', 'production_count'),
           ('inventory_snapshot', 'on_hand_qty')
) AS rules (table_name, column_name)
LEFT JOIN (
    SELECT 'unit_cost' AS column_name, line_no, unit_cost > 0 AS holds FROM first_equipment
    UNION ALL SELECT 'lead_time_days', line_no, lead_time_days > 0 FROM first_equipment
    UNION ALL SELECT 'units_requested', line_no, units_requested >= 0 FROM first_demand
    UNION ALL SELECT 'production_count', line_no, production_count >= 0 FROM first_demand
    UNION ALL SELECT 'on_hand_qty', line_no, on_hand_qty > 0 FROM first_inventory
) USING (column_name)
GROUP BY table_name, column_name
