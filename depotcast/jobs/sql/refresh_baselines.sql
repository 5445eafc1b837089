WITH rebuilt AS (
    SELECT sku_id, location_id, week_start_date, units_requested,
           (lag(units_requested) OVER earlier)::DOUBLE AS naive_forecast,
           CASE WHEN count(*) OVER earlier = 4 THEN avg(units_requested) OVER earlier END
               AS ma4_forecast
    FROM merge_demand_corrections
    WINDOW earlier AS (PARTITION BY sku_id, location_id ORDER BY week_start_date
                       ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT sku_id, location_id, week_start_date,
       CASE WHEN o.units_requested IS NULL THEN 'added'
            WHEN n.units_requested IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       n.units_requested, n.naive_forecast, n.ma4_forecast
FROM baseline_forecasts AS o FULL JOIN rebuilt AS n USING (sku_id, location_id, week_start_date)
WHERE o.units_requested IS DISTINCT FROM n.units_requested
   OR o.naive_forecast IS DISTINCT FROM n.naive_forecast
   OR o.ma4_forecast IS DISTINCT FROM n.ma4_forecast
