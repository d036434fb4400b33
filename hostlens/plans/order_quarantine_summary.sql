-- Quarantined order rows per fault (a row with several faults counts under each).
SELECT reason, row_count FROM (
    SELECT 'null_booked_at' AS reason, count(*) FILTER (WHERE booked_at IS NULL) AS row_count FROM dw_orders
    UNION ALL SELECT 'null_seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM dw_orders
    UNION ALL SELECT 'negative_gmv', count(*) FILTER (WHERE order_gmv_usd < 0) FROM dw_orders
    UNION ALL SELECT 'negative_items', count(*) FILTER (WHERE order_number_items < 0) FROM dw_orders
) AS r
WHERE row_count > 0
