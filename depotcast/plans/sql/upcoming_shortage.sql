WITH upcoming AS (
    SELECT *,
           sum(expected_demand) OVER (PARTITION BY sku_id, location_id ORDER BY week_start_date)
               AS used
    FROM scheduled_demand, (SELECT max(week_start_date) AS last_week FROM clean_demand)
    WHERE week_start_date > last_week
)
SELECT sku_id, location_id, on_hand_qty,
       count(*) - count(expected_demand) AS unknown_weeks,
       coalesce(sum(expected_demand), 0) AS upcoming_demand,
       min(week_start_date) FILTER (round(used, 6) > on_hand_qty) AS first_short_week,
       coalesce(first_short_week < last_week + 7 + lead_time_days, false) AS too_late
FROM upcoming
JOIN clean_inventory USING (sku_id, location_id)
JOIN clean_equipment USING (sku_id)
GROUP BY sku_id, location_id, on_hand_qty, last_week, lead_time_days
