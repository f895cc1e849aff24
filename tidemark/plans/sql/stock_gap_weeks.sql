-- Weekly fact rows with stock 0, and why.
WITH f AS (SELECT * FROM ({{weekly_sales_inventory}}) WHERE inv_on_hand_qty_wk = 0),
d AS (SELECT i.*, w.sold_wk_sk FROM inventory i JOIN ({{parts/calendar_weeks}}) w ON i.inv_date_sk = w.d_date_sk),
latest AS (SELECT inv_warehouse_sk, inv_item_sk, sold_wk_sk, max(inv_date_sk) AS ld FROM d GROUP BY 1, 2, 3),
status AS (
  SELECT l.inv_warehouse_sk, l.inv_item_sk, l.sold_wk_sk,
         bool_and(d.inv_quantity_on_hand IS NULL) AS all_null
  FROM latest l JOIN d ON d.inv_warehouse_sk = l.inv_warehouse_sk AND d.inv_item_sk = l.inv_item_sk
                       AND d.sold_wk_sk = l.sold_wk_sk AND d.inv_date_sk = l.ld
  GROUP BY 1, 2, 3)
SELECT f.warehouse_sk, f.item_sk, f.sold_wk_sk, f.sum_qty_wk,
       CASE WHEN f.warehouse_sk IS NULL THEN 'no_warehouse' WHEN s.inv_item_sk IS NULL THEN 'missing'
            WHEN s.all_null THEN 'null' ELSE 'zero' END AS count_status
FROM f LEFT JOIN status s ON s.inv_warehouse_sk = f.warehouse_sk AND s.inv_item_sk = f.item_sk AND s.sold_wk_sk = f.sold_wk_sk
