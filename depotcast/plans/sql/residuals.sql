-- The moving average's test errors, with the category of SKUs that have one.
SELECT p.*, equipment_category, units_requested - ma4_forecast AS residual
FROM backtest_predictions AS p LEFT JOIN clean_equipment USING (sku_id)
