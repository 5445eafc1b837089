SELECT sku_id, location_id, week_start_date, units_requested,
       (lag(units_requested) OVER earlier)::DOUBLE AS naive_forecast,
       CASE WHEN count(*) OVER earlier = 4 THEN avg(units_requested) OVER earlier END
           AS ma4_forecast
FROM clean_demand
WINDOW earlier AS (PARTITION BY sku_id, location_id ORDER BY week_start_date
                   ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
