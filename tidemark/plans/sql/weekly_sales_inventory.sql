-- Weekly sales-versus-stock fact, stated directly over the raw tables.
WITH lines AS (
    SELECT cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk,
           cs_quantity AS quantity, cs_sales_price * cs_quantity AS sales_amt, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_sales_price * ws_quantity, ws_net_profit
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
),
weeks AS (
    SELECT d.d_date_sk, d.yr_num, d.wk_num, s.d_date_sk AS sold_wk_sk
    FROM date_dim d JOIN date_dim s ON s.yr_num = d.yr_num AND s.wk_num = d.wk_num AND s.day_of_wk_num = 0
),
wk_sales AS (
    SELECT l.warehouse_sk, l.item_sk, w.sold_wk_sk, max(w.wk_num) AS sold_wk_num, max(w.yr_num) AS sold_yr_num,
           CAST(sum(l.quantity) AS BIGINT) AS sum_qty_wk,
           CAST(sum(l.sales_amt) AS DECIMAL(18,2)) AS sum_amt_wk,
           CAST(sum(l.net_profit) AS DECIMAL(18,2)) AS sum_profit_wk
    FROM lines l JOIN weeks w ON l.sold_date_sk = w.d_date_sk
    GROUP BY 1, 2, 3
    HAVING sum(l.quantity) > 0
),
inv_dated AS (
    SELECT i.inv_warehouse_sk, i.inv_item_sk, w.sold_wk_sk, i.inv_date_sk,
           coalesce(i.inv_quantity_on_hand, 0) AS q
    FROM inventory i JOIN weeks w ON i.inv_date_sk = w.d_date_sk
),
stock AS (
    SELECT inv_warehouse_sk, inv_item_sk, sold_wk_sk, max(q) AS stock
    FROM inv_dated x
    WHERE inv_date_sk = (SELECT max(inv_date_sk) FROM inv_dated y
                         WHERE y.inv_warehouse_sk = x.inv_warehouse_sk AND y.inv_item_sk = x.inv_item_sk
                           AND y.sold_wk_sk = x.sold_wk_sk)
    GROUP BY 1, 2, 3
),
joined AS (
    SELECT s.*, CAST(coalesce(k.stock, 0) AS BIGINT) AS inv
    FROM wk_sales s LEFT JOIN stock k
      ON k.inv_warehouse_sk = s.warehouse_sk AND k.inv_item_sk = s.item_sk AND k.sold_wk_sk = s.sold_wk_sk
)
SELECT warehouse_sk, item_sk, sold_wk_sk, sold_wk_num, sold_yr_num, sum_qty_wk, sum_amt_wk, sum_profit_wk,
       CAST(round(CAST(sum_qty_wk AS DECIMAL(38,6)) / 7) AS BIGINT) AS avg_qty_dy,
       CAST(round(CAST(sum_amt_wk AS DECIMAL(38,6)) / 7) AS BIGINT) AS avg_daily_amt_wk,
       CAST(round(CAST(sum_profit_wk AS DECIMAL(38,6)) / 7) AS BIGINT) AS avg_daily_net_profit_wk,
       inv AS inv_on_hand_qty_wk,
       CAST(round(CAST(inv AS DECIMAL(38,10)) / sum_qty_wk) AS BIGINT) AS wks_sply,
       sum_qty_wk > 7 * inv AS low_stock_flg_wk
FROM joined
