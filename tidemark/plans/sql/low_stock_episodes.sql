-- Runs of successive weeks low on stock; a run starts where the week before isn't low.
WITH f AS (SELECT * FROM ({{weekly_sales_inventory}}) WHERE warehouse_sk IS NOT NULL),
low AS (SELECT item_sk, warehouse_sk, sold_wk_sk, sum_qty_wk FROM f WHERE low_stock_flg_wk),
starts AS (
    SELECT a.*, CASE WHEN b.sold_wk_sk IS NULL THEN a.sold_wk_sk END AS first_wk FROM low a
    LEFT JOIN low b ON b.item_sk = a.item_sk AND b.warehouse_sk = a.warehouse_sk AND b.sold_wk_sk = a.sold_wk_sk - 7
),
runs AS (SELECT *, max(first_wk) OVER (PARTITION BY item_sk, warehouse_sk ORDER BY sold_wk_sk) AS run FROM starts)
SELECT item_sk, warehouse_sk, run AS first_wk_sk, max(sold_wk_sk) AS last_wk_sk, count(*) AS weeks, sum(sum_qty_wk) AS sum_qty,
       max(sold_wk_sk) = (SELECT max(sold_wk_sk) FROM f) AS is_open
FROM runs GROUP BY item_sk, warehouse_sk, run
