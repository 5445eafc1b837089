-- The unrounded policy of every plannable series at four service levels.
SELECT * EXCLUDE (plan_status, z),
       lead_time_days / 7 AS lead_time_weeks,
       avg_weekly_forecast_demand * lead_time_weeks AS lead_time_demand,
       z * std_error * sqrt(lead_time_weeks) AS safety_stock,
       lead_time_demand + safety_stock AS reorder_point,
       on_hand_qty / nullif(avg_weekly_forecast_demand, 0) AS weeks_of_cover,
       CASE WHEN on_hand_qty < safety_stock THEN 'Critical'
            WHEN on_hand_qty < reorder_point THEN 'Reorder Now'
            ELSE 'OK' END AS risk_status,
       round_even(greatest(reorder_point - on_hand_qty, 0), 0)::BIGINT AS reorder_qty_recommended
FROM policy_inputs, (
    VALUES (80, 0.8416212335729143e0), (90, 1.2815515655446004e0),
           (95, 1.6448536269514722e0), (99, 2.3263478740408408e0)
) AS levels (service_level_pct, z)
WHERE plan_status = 'ready'
