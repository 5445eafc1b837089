SELECT production_type, count(*) AS weeks_observed, sum(units_requested)::BIGINT AS total_demand,
       floor(100 * total_demand / weeks_observed + 0.5) / 100 AS avg_weekly_demand
FROM clean_demand
GROUP BY production_type
