SELECT sku_id, location_id, count(*) AS weeks,
       weeks / nullif(count(size), 0) AS demand_interval,
       (stddev_pop(size) / avg(size)) ** 2 AS squared_cv,
       CASE WHEN count(size) = 0 THEN 'no demand'
            WHEN round(squared_cv, 9) > 0.49 THEN if(demand_interval > 1.32, 'lumpy', 'erratic')
            ELSE if(demand_interval > 1.32, 'intermittent', 'smooth') END AS pattern
FROM (SELECT sku_id, location_id, nullif(units_requested, 0) AS size FROM clean_demand)
GROUP BY sku_id, location_id
