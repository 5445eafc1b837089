SELECT DISTINCT sku_id, location_id, recent_avg_weekly_demand, stocking_factor,
       greatest(round_even(recent_avg_weekly_demand * 4 * stocking_factor, 0), 1)::BIGINT
           AS target_stock
FROM recent_demand_cover JOIN stocking_targets USING (sku_id, location_id)
WHERE isfinite(stocking_factor)
