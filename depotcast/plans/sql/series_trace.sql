SELECT * FROM baseline_forecasts
SEMI JOIN (
    SELECT sku_id, location_id FROM clean_demand
    GROUP BY sku_id, location_id
    ORDER BY sum(units_requested) DESC, sku_id, location_id
    LIMIT 1
) USING (sku_id, location_id)
ORDER BY week_start_date
LIMIT 8 OFFSET 4
