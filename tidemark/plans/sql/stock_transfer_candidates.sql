-- Other warehouses with stock to spare for items that are low somewhere.
WITH f AS ({{weekly_sales_inventory}}), s AS ({{weekly_inventory_latest}})
SELECT low.item_sk, low.sold_wk_sk, low.warehouse_sk AS to_warehouse_sk, s.warehouse_sk AS from_warehouse_sk,
       low.sum_qty_wk - low.inv_on_hand_qty_wk AS short_qty, s.inv_on_hand_qty - coalesce(own.sum_qty_wk, 0) AS spare_qty
FROM f low
JOIN s ON s.item_sk = low.item_sk AND s.sold_wk_sk = low.sold_wk_sk AND s.warehouse_sk <> low.warehouse_sk
LEFT JOIN f own ON own.item_sk = s.item_sk AND own.sold_wk_sk = s.sold_wk_sk AND own.warehouse_sk = s.warehouse_sk
WHERE low.low_stock_flg_wk AND s.inv_on_hand_qty > coalesce(own.sum_qty_wk, 0)
