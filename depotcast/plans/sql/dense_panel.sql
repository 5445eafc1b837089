WITH counted AS (FROM valid_requests SEMI JOIN week_spine USING (week_start_date))
SELECT sku_id, location_id, week_start_date, coalesce(sum(units), 0)::BIGINT AS units_requested
FROM (FROM week_spine, (SELECT DISTINCT sku_id, location_id FROM counted))
LEFT JOIN counted USING (sku_id, location_id, week_start_date)
GROUP BY ALL
