WITH figures AS (
    SELECT coalesce(sum(COLUMNS('_count$|^total_')), 0)::BIGINT FROM dashboard_kpi_summary
)
SELECT 'dashboard_inventory_risk' AS export_name,
       (SELECT count(*) FROM dashboard_inventory_risk) AS row_count, 14 AS column_count, *
FROM figures
UNION ALL
SELECT 'dashboard_forecast_vs_actual', count(*), 9, NULL, NULL, NULL, NULL
FROM dashboard_forecast_vs_actual
UNION ALL
SELECT 'dashboard_kpi_summary', (SELECT count(*) FROM dashboard_kpi_summary), 6, * FROM figures
