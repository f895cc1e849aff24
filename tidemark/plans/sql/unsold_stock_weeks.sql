-- Weekly stock above 0 with no weekly fact row.
SELECT k.item_sk, k.warehouse_sk, k.sold_wk_sk, k.inv_on_hand_qty FROM ({{weekly_inventory_latest}}) k
WHERE k.inv_on_hand_qty > 0 AND NOT EXISTS (
  SELECT 1 FROM ({{weekly_sales_inventory}}) f
  WHERE f.item_sk = k.item_sk AND f.warehouse_sk = k.warehouse_sk AND f.sold_wk_sk = k.sold_wk_sk)
