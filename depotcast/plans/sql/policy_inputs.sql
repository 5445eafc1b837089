SELECT sku_id, location_id, on_hand_qty, equipment_name, equipment_category, lead_time_days,
       avg_weekly_forecast_demand, std_error,
       CASE WHEN lead_time_days IS NULL THEN 'unknown_sku'
            WHEN avg_weekly_forecast_demand IS NULL THEN 'no_forecast'
            WHEN std_error IS NULL THEN 'no_error_estimate'
            ELSE 'ready' END AS plan_status
FROM clean_inventory
LEFT JOIN clean_equipment USING (sku_id)
LEFT JOIN avg_forecast_demand USING (sku_id, location_id)
LEFT JOIN error_by_category USING (equipment_category)
