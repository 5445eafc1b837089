SELECT sku_id, location_id, avg(ma4_forecast) AS avg_weekly_forecast_demand
FROM backtest_predictions
GROUP BY ALL
