SELECT quick_risk_flag, risk_status, count(sku_id) AS sku_locations,
       coalesce(sum(reorder_qty_recommended), 0)::BIGINT AS total_units_to_reorder
FROM (
    FROM unnest(['Potential Risk', 'Likely OK']) AS flags (quick_risk_flag),
         unnest(['Critical', 'Reorder Now', 'OK']) AS statuses (risk_status)
)
LEFT JOIN (
    SELECT sku_id, risk_status, reorder_qty_recommended,
           if(r.on_hand_qty < recent_avg_weekly_demand * (lead_time_days / 7),
              'Potential Risk', 'Likely OK') AS quick_risk_flag
    FROM inventory_recommendations AS r JOIN recent_demand_cover USING (sku_id, location_id)
) USING (quick_risk_flag, risk_status)
GROUP BY ALL
