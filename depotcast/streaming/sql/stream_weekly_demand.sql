SELECT sku_id, location_id, week_start_date, count(*) AS request_count,
       sum(units)::BIGINT AS units_requested
FROM valid_requests
WHERE NOT is_late
GROUP BY ALL
