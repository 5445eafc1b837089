SELECT sku_id, location_id, count(*) AS recent_weeks,
       avg(units_requested) AS recent_avg_weekly_demand, on_hand_qty,
       on_hand_qty / nullif(recent_avg_weekly_demand, 0) AS weeks_of_cover
FROM clean_demand LEFT JOIN clean_inventory USING (sku_id, location_id)
WHERE week_start_date > (SELECT max(week_start_date) - 84 FROM clean_demand)
GROUP BY sku_id, location_id, on_hand_qty
