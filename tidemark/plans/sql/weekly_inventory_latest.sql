-- One stock row per item, warehouse and calendar week: the latest count of the week.
WITH weeks AS (
    SELECT d.d_date_sk, d.yr_num, d.wk_num, s.d_date_sk AS sold_wk_sk
    FROM date_dim d JOIN date_dim s ON s.yr_num = d.yr_num AND s.wk_num = d.wk_num AND s.day_of_wk_num = 0
), dated AS (
    SELECT i.*, w.yr_num, w.wk_num, w.sold_wk_sk FROM inventory i JOIN weeks w ON i.inv_date_sk = w.d_date_sk
), latest AS (
    SELECT inv_item_sk, inv_warehouse_sk, sold_wk_sk, max(inv_date_sk) AS latest_date_sk, count(*) AS count_rows,
           max(wk_num) AS wk_num, max(yr_num) AS yr_num
    FROM dated GROUP BY 1, 2, 3
)
SELECT l.inv_item_sk AS item_sk, l.inv_warehouse_sk AS warehouse_sk, l.sold_wk_sk, l.wk_num, l.yr_num, l.latest_date_sk,
       (SELECT CAST(max(coalesce(x.inv_quantity_on_hand, 0)) AS BIGINT) FROM dated x
        WHERE x.inv_item_sk = l.inv_item_sk AND x.inv_warehouse_sk = l.inv_warehouse_sk
          AND x.inv_date_sk = l.latest_date_sk) AS inv_on_hand_qty,
       l.count_rows
FROM latest l
