-- Every week of each item and warehouse from its first sale to the latest week sold.
WITH f AS ({{weekly_sales_inventory}}), s AS ({{weekly_inventory_latest}}),
pairs AS (SELECT item_sk, warehouse_sk, min(sold_wk_sk) AS first_wk FROM f WHERE warehouse_sk IS NOT NULL GROUP BY 1, 2),
last_day AS (
    SELECT max(sold_date_sk) AS d FROM ({{parts/all_sales_lines}}) JOIN date_dim ON d_date_sk = sold_date_sk
    WHERE quantity IS NOT NULL AND sales_price IS NOT NULL
),
grid AS (
    SELECT item_sk, warehouse_sk, d_date_sk AS sold_wk_sk FROM pairs JOIN date_dim ON day_of_wk_num = 0 AND d_date_sk >= first_wk
    WHERE d_date_sk <= (SELECT max(sold_wk_sk) FROM f WHERE warehouse_sk IS NOT NULL)
),
panel AS (
    SELECT g.*, coalesce(f.sum_qty_wk, 0) AS qty, coalesce(f.low_stock_flg_wk, false) AS low, s.inv_on_hand_qty
    FROM grid g LEFT JOIN f USING (item_sk, warehouse_sk, sold_wk_sk) LEFT JOIN s USING (item_sk, warehouse_sk, sold_wk_sk)
)
SELECT item_sk, warehouse_sk, sold_wk_sk, qty AS sum_qty_wk, low AS low_stock_flg_wk, inv_on_hand_qty AS on_hand_qty,
       lag(qty) OVER w AS qty_prev_1,
       (lag(qty) OVER w + lag(qty, 2) OVER w + lag(qty, 3) OVER w + lag(qty, 4) OVER w) / 4 AS avg_qty_prev_4,
       sold_wk_sk + 6 <= (SELECT d FROM last_day) AS is_complete
FROM panel WINDOW w AS (PARTITION BY item_sk, warehouse_sk ORDER BY sold_wk_sk)
