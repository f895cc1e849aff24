-- Usable lines of both channels in one layout.
SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
       cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
       CAST(cs_sales_price * cs_quantity AS DECIMAL(18,2)) AS sales_amt, CAST(cs_net_profit AS DECIMAL(18,2)) AS net_profit
FROM catalog_sales WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
UNION ALL
SELECT 'web', ws_order_number, ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity,
       CAST(ws_sales_price * ws_quantity AS DECIMAL(18,2)), CAST(ws_net_profit AS DECIMAL(18,2))
FROM web_sales WHERE ws_sold_date_sk IS NOT NULL AND ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
