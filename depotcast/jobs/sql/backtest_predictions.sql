SELECT * FROM baseline_forecasts
WHERE ma4_forecast IS NOT NULL AND week_start_date >= (SELECT min(cutoff_date) FROM time_split)
