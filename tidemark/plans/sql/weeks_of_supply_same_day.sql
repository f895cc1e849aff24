-- Stock over quantity per week number and item, over every same-day pairing of a line and a count.
SELECT * FROM (
  SELECT d.wk_num, i.i_item_sk, i.i_product_name,
         CAST(sum(v.inv_quantity_on_hand) AS DOUBLE) / nullif(CAST(sum(cs_quantity) AS DOUBLE), 0) AS wks_sply
  FROM catalog_sales JOIN item i ON cs_item_sk = i.i_item_sk JOIN date_dim d ON cs_sold_date_sk = d.d_date_sk
  JOIN inventory v ON v.inv_date_sk = d.d_date_sk AND v.inv_item_sk = i.i_item_sk
  GROUP BY 1, 2, 3
) WHERE wks_sply > 0
