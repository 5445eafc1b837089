SELECT count(*) AS row_count,
       100 * count(*) FILTER (units_requested = 0) / nullif(row_count, 0) AS zero_pct,
       100 * count(*) FILTER (units_requested > 20) / nullif(row_count, 0) AS over_20_pct
FROM demand_with_category
