-- Each usable shelf count once, numbered from the latest of its series.
SELECT *,
       row_number() OVER (PARTITION BY sku_id, location_id ORDER BY counted_at DESC, count_id DESC)
           AS age
FROM (
    SELECT DISTINCT count_id, counted_at, on_hand_qty,
           nullif(regexp_replace(sku_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS sku_id,
           nullif(regexp_replace(location_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location_id
    FROM stock_counts
)
WHERE sku_id IS NOT NULL AND location_id IS NOT NULL AND counted_at IS NOT NULL AND on_hand_qty >= 0
