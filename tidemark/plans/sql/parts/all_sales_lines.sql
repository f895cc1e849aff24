SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_sold_date_sk AS sold_date_sk, cs_item_sk AS item_sk,
       cs_warehouse_sk AS warehouse_sk, cs_bill_customer_sk AS bill_customer_sk, cs_quantity AS quantity,
       cs_sales_price AS sales_price, cs_net_profit AS net_profit, cs_loaded_at AS loaded_at
FROM catalog_sales
UNION ALL
SELECT 'web', ws_order_number, ws_sold_date_sk, ws_item_sk, ws_warehouse_sk, ws_bill_customer_sk, ws_quantity,
       ws_sales_price, ws_net_profit, ws_loaded_at
FROM web_sales
