SELECT * EXCLUDE (ahead),
       CASE WHEN ahead < 0.8 THEN 'A' WHEN ahead < 0.95 THEN 'B' ELSE 'C' END AS value_class
FROM (
    SELECT sku_id, equipment_category, sum(units_requested) * unit_cost AS demand_value,
           sum(demand_value) OVER by_value / nullif(sum(demand_value) OVER (), 0)
               AS cumulative_share,
           round(cumulative_share - demand_value / sum(demand_value) OVER (), 9) AS ahead
    FROM clean_demand JOIN clean_equipment USING (sku_id)
    GROUP BY sku_id, equipment_category, unit_cost
    WINDOW by_value AS (ORDER BY demand_value DESC, sku_id)
)
