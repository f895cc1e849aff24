-- Stock per week number and warehouse.
SELECT d.wk_num, w.w_warehouse_sk, w.w_warehouse_name, CAST(sum(inv_quantity_on_hand) AS BIGINT) AS inv_on_hand_qnt_per_week
FROM inventory JOIN date_dim d ON inv_date_sk = d.d_date_sk JOIN warehouse w ON inv_warehouse_sk = w.w_warehouse_sk
GROUP BY 1, 2, 3
