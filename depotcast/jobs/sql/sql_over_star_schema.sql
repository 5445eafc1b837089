SELECT location_id, location_name, equipment_category,
       count(*) AS stocked_skus,
       sum(on_hand_qty)::BIGINT AS units_on_hand,
       sum((SELECT sum(units_requested) FROM clean_demand
            WHERE sku_id = s.sku_id AND location_id = s.location_id AND season IS NOT NULL))::BIGINT
           AS units_requested,
       sum((SELECT arg_max(ma4_forecast, week_start_date) FROM backtest_predictions
            WHERE sku_id = s.sku_id AND location_id = s.location_id)) AS latest_weekly_forecast,
       sum((SELECT reorder_qty_recommended FROM inventory_recommendations
            WHERE sku_id = s.sku_id AND location_id = s.location_id))::BIGINT AS units_to_reorder
FROM clean_inventory AS s
JOIN loaded_equipment USING (sku_id)
JOIN loaded_locations USING (location_id)
GROUP BY location_id, location_name, equipment_category
