SELECT count(*) - count(sku_id) AS null_sku_id,
       count(*) - count(location_id) AS null_location_id,
       count(*) - count(units_requested) AS null_units_requested
FROM fact_demand_weekly
