SELECT sku_id, equipment_name, equipment_category,
       sum(units_requested)::BIGINT AS total_demand,
       floor(100 * total_demand / count(*) + 0.5) / 100 AS avg_weekly_demand,
       max(units_requested) AS max_weekly_demand
FROM clean_demand JOIN clean_equipment USING (sku_id)
GROUP BY sku_id, equipment_name, equipment_category
ORDER BY total_demand DESC, sku_id
LIMIT 10
