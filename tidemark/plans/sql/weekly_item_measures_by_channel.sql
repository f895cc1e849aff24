-- Weekly measures per channel and item; a week belongs to the calendar's year.
SELECT channel, yr_num, wk_num, i_item_sk, i_product_name, CAST(sum(quantity) AS BIGINT) AS sum_qty_wk,
       CAST(sum(sales_price * quantity) AS DECIMAL(18,2)) AS sum_amt_wk, CAST(sum(net_profit) AS DECIMAL(18,2)) AS sum_profit_wk,
       sum(quantity) / 7 AS avg_qty_dy
FROM ({{parts/all_sales_lines}}) JOIN item ON i_item_sk = item_sk JOIN date_dim ON d_date_sk = sold_date_sk
GROUP BY 1, 2, 3, 4, 5
