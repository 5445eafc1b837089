WITH mondays AS (
    SELECT sku_id, location_id, week_start_date FROM clean_demand WHERE isodow(week_start_date) = 1
), spans AS (
    SELECT sku_id, location_id, min(week_start_date) AS opened, max(week_start_date) AS closed
    FROM mondays GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(opened), max(closed), INTERVAL 7 DAY))::DATE
               AS week_start_date
    FROM spans
), absent AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id, location_id ORDER BY week_start_date) AS nth
    FROM (FROM spans, calendar) ANTI JOIN mondays USING (sku_id, location_id, week_start_date)
)
SELECT sku_id, location_id,
       min(week_start_date) AS gap_start,
       max(week_start_date) AS gap_end,
       count(*)::INT AS missing_weeks,
       CASE WHEN gap_end < opened THEN 'leading'
            WHEN gap_start > closed THEN 'trailing'
            ELSE 'inner' END AS gap_kind
FROM absent
GROUP BY sku_id, location_id, opened, closed, week_start_date - 7 * nth::INT
