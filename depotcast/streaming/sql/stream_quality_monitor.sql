SELECT week_start_date, count(*) AS row_count,
       count(*) FILTER (d.sku_id IS NULL OR d.location_id IS NULL) AS null_id_rows,
       count(*) - count(units_requested) AS null_units_rows,
       count(*) FILTER (units_requested < 0 OR production_count < 0) AS negative_rows,
       count(*) FILTER (production_type IS NULL AND production_count IS DISTINCT FROM 0)
           AS unexplained_rows,
       count(*) FILTER (d.sku_id IS DISTINCT FROM e.sku_id
                        OR d.location_id IS DISTINCT FROM l.location_id) AS orphan_rows
FROM fact_demand_weekly AS d
LEFT JOIN (SELECT DISTINCT sku_id FROM dim_equipment) AS e ON d.sku_id = e.sku_id
LEFT JOIN (SELECT DISTINCT location_id FROM dim_location) AS l ON d.location_id = l.location_id
GROUP BY week_start_date
