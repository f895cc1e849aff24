-- Catalog lines per week number (years merged) and item.
SELECT d.wk_num, i.i_item_sk, i.i_product_name, CAST(sum(cs_sales_price * cs_quantity) AS DECIMAL(18,2)) AS amount_per_week
FROM catalog_sales JOIN item i ON cs_item_sk = i.i_item_sk JOIN date_dim d ON cs_sold_date_sk = d.d_date_sk

GROUP BY 1, 2, 3

