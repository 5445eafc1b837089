SELECT row_count, zero_pct, over_20_pct,
       (SELECT arg_min(avg_weekly_total, year) FROM yearly_weekly_average) AS first_year_avg,
       (SELECT arg_max(avg_weekly_total, year) FROM yearly_weekly_average) AS last_year_avg,
       (SELECT peak_month FROM peak_trough_month) AS peak_month,
       (SELECT trough_month FROM peak_trough_month) AS trough_month,
       (SELECT first(member ORDER BY total_demand DESC, member) FROM demand_totals
        WHERE dimension = 'category') AS top_category,
       (SELECT first(member ORDER BY total_demand DESC, member) FROM demand_totals
        WHERE dimension = 'location') AS top_location_id,
       (SELECT first(sku_id ORDER BY round(cv, 9) DESC NULLS LAST, sku_id)
        FROM sku_volatility_sample) AS most_volatile_sku
FROM zero_and_tail_share
