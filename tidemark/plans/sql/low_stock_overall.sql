-- One-row low-stock check over same-day pairings, three-valued flag.
SELECT a AS avg_qnt_per_day, s AS inv_on_hand_qnt_per_week, (a > 0 AND a > s) AS low_stock_flg_wk FROM (
  SELECT sum(cs_quantity) / 7.0 AS a, CAST(sum(v.inv_quantity_on_hand) AS BIGINT) AS s
  FROM catalog_sales JOIN item i ON cs_item_sk = i.i_item_sk JOIN date_dim d ON cs_sold_date_sk = d.d_date_sk
  JOIN inventory v ON v.inv_date_sk = d.d_date_sk AND v.inv_item_sk = i.i_item_sk)
