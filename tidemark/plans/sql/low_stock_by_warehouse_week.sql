-- Item-weeks, flagged and stock-less rows of the weekly fact per warehouse and week.
SELECT warehouse_sk, sold_wk_sk, count(*) AS item_weeks, count(*) FILTER (WHERE low_stock_flg_wk) AS flagged,
       CAST(count(*) FILTER (WHERE low_stock_flg_wk) AS DOUBLE) / count(*) AS flagged_share,
       count(*) FILTER (WHERE inv_on_hand_qty_wk = 0) AS missing_stock
FROM ({{weekly_sales_inventory}}) GROUP BY 1, 2
