-- Item weekly quantity against every warehouse's weekly stock of the same week number.
WITH q AS (
  SELECT d.wk_num, i.i_item_sk, i.i_product_name, CAST(sum(cs_quantity) AS BIGINT) AS quantity_per_week
  FROM catalog_sales JOIN item i ON cs_item_sk = i.i_item_sk JOIN date_dim d ON cs_sold_date_sk = d.d_date_sk
  GROUP BY 1, 2, 3
), s AS (
  SELECT d.wk_num, w.w_warehouse_sk, CAST(sum(inv_quantity_on_hand) AS BIGINT) AS inv_on_hand_qnt_per_week
  FROM inventory JOIN date_dim d ON inv_date_sk = d.d_date_sk JOIN warehouse w ON inv_warehouse_sk = w.w_warehouse_sk
  GROUP BY 1, 2
)
SELECT q.wk_num, q.i_item_sk, q.i_product_name, q.quantity_per_week, s.inv_on_hand_qnt_per_week,
       CAST(s.inv_on_hand_qnt_per_week AS DOUBLE) / nullif(CAST(q.quantity_per_week AS DOUBLE), 0) AS wks_sply
FROM q JOIN s ON q.wk_num = s.wk_num
