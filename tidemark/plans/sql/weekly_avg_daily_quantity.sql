-- Catalog lines per week number (years merged) and item.
SELECT d.wk_num, i.i_item_sk, i.i_product_name, sum(cs_quantity) / 7.0 AS avg_qnt_per_day
FROM catalog_sales JOIN item i ON cs_item_sk = i.i_item_sk JOIN date_dim d ON cs_sold_date_sk = d.d_date_sk

GROUP BY 1, 2, 3
HAVING sum(cs_quantity) / 7.0 > 0
