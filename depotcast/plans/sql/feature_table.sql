SELECT sku_id, location_id, week_start_date, data_split, units_requested,
       lag(units_requested, 1) OVER earlier AS lag_1,
       lag(units_requested, 2) OVER earlier AS lag_2,
       lag(units_requested, 3) OVER earlier AS lag_3,
       lag(units_requested, 4) OVER earlier AS lag_4,
       stddev_samp(units_requested) OVER earlier AS rolling_4wk_std,
       lag_1::DOUBLE AS naive_forecast,
       avg(units_requested) OVER earlier AS ma4_forecast,
       sku_train_avg_demand, month, quarter, week_of_year, is_production_active,
       equipment_category, production_type, production_size
FROM split_demand
JOIN train_mean_encoding USING (sku_id)
LEFT JOIN clean_equipment USING (sku_id)
WHERE sku_train_avg_demand IS NOT NULL
WINDOW earlier AS (PARTITION BY sku_id, location_id ORDER BY week_start_date
                   ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 4
