-- Sales and weekly stock per warehouse and calendar week.
WITH s AS (
  SELECT l.warehouse_sk, w.sold_wk_sk, sum(quantity) AS quantity, sum(sales_amt) AS sales_amt,
         count(DISTINCT item_sk) AS items_sold
  FROM ({{parts/usable_sales_lines}}) l JOIN ({{parts/calendar_weeks}}) w ON l.sold_date_sk = w.d_date_sk
  WHERE l.warehouse_sk IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT warehouse_sk, sold_wk_sk, sum(inv_on_hand_qty) AS stock FROM ({{weekly_inventory_latest}}) GROUP BY 1, 2
)
SELECT coalesce(s.warehouse_sk, k.warehouse_sk) AS warehouse_sk, coalesce(s.sold_wk_sk, k.sold_wk_sk) AS sold_wk_sk,
       wh.w_warehouse_name, CAST(coalesce(s.quantity, 0) AS BIGINT) AS quantity,
       CAST(coalesce(s.sales_amt, 0) AS DECIMAL(18,2)) AS sales_amt, coalesce(s.items_sold, 0) AS items_sold,
       CAST(coalesce(k.stock, 0) AS BIGINT) AS stock
FROM s FULL OUTER JOIN k ON s.warehouse_sk = k.warehouse_sk AND s.sold_wk_sk = k.sold_wk_sk
LEFT JOIN warehouse wh ON wh.w_warehouse_sk = coalesce(s.warehouse_sk, k.warehouse_sk)
