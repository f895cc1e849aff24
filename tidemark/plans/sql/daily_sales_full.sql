-- Daily sales fact over every usable line of both channels.
WITH lines AS (
    SELECT cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk,
           cs_quantity AS quantity, cs_sales_price * cs_quantity AS sales_amt, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
    UNION ALL
    SELECT ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_sales_price * ws_quantity, ws_net_profit
    FROM web_sales
    WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
)
SELECT l.warehouse_sk, l.item_sk, l.sold_date_sk, max(d.wk_num) AS sold_wk_num, max(d.yr_num) AS sold_yr_num,
       CAST(sum(l.quantity) AS BIGINT) AS daily_qnt, CAST(sum(l.sales_amt) AS DECIMAL(18,2)) AS daily_sales_amt,
       CAST(sum(l.net_profit) AS DECIMAL(18,2)) AS daily_net_profit
FROM lines l LEFT JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
GROUP BY 1, 2, 3
