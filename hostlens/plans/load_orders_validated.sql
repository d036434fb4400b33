-- Well-formed order rows: booked_at and seller_id present, no negative amount or item count.
SELECT * FROM dw_orders
WHERE booked_at IS NOT NULL AND seller_id IS NOT NULL
  AND coalesce(order_gmv_usd >= 0, true) AND coalesce(order_number_items >= 0, true)
