SELECT sku_id, location_id, max(week_start_date) AS last_week,
       arg_max(units_requested, week_start_date)::DOUBLE AS naive_forecast,
       CASE WHEN count(*) = 4 THEN avg(units_requested) END AS ma4_forecast,
       CASE WHEN count(*) = 4 THEN stddev_samp(units_requested) END AS rolling_4wk_std
FROM (
    FROM clean_demand
    QUALIFY row_number() OVER (PARTITION BY sku_id, location_id ORDER BY week_start_date DESC) <= 4
)
GROUP BY sku_id, location_id
