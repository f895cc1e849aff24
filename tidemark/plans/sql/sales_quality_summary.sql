-- Lines failing each quality check, per channel; every channel and check appears.
WITH l AS ({{parts/all_sales_lines}}),
grid AS (
  SELECT channel, "check" FROM (VALUES ('catalog'), ('web')) c(channel),
       (VALUES ('lines'), ('null_date'), ('date_not_in_calendar'), ('null_quantity'), ('non_positive_quantity'),
               ('null_price'), ('null_profit'), ('null_warehouse'), ('unknown_warehouse'), ('unknown_item'),
               ('null_customer'), ('unknown_customer'), ('repeated'), ('late')) k("check")
),
f AS (
  SELECT channel, 'lines' AS "check", count(*) AS n FROM l GROUP BY 1
  UNION ALL SELECT channel, 'null_date', count(*) FROM l WHERE sold_date_sk IS NULL GROUP BY 1
  UNION ALL SELECT channel, 'date_not_in_calendar', count(*) FROM l
            WHERE sold_date_sk IS NOT NULL AND sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim) GROUP BY 1
  UNION ALL SELECT channel, 'null_quantity', count(*) FROM l WHERE quantity IS NULL GROUP BY 1
  UNION ALL SELECT channel, 'non_positive_quantity', count(*) FROM l WHERE quantity <= 0 GROUP BY 1
  UNION ALL SELECT channel, 'null_price', count(*) FROM l WHERE sales_price IS NULL GROUP BY 1
  UNION ALL SELECT channel, 'null_profit', count(*) FROM l WHERE net_profit IS NULL GROUP BY 1
  UNION ALL SELECT channel, 'null_warehouse', count(*) FROM l WHERE warehouse_sk IS NULL GROUP BY 1
  UNION ALL SELECT channel, 'unknown_warehouse', count(*) FROM l
            WHERE warehouse_sk IS NOT NULL AND warehouse_sk NOT IN (SELECT w_warehouse_sk FROM warehouse) GROUP BY 1
  UNION ALL SELECT channel, 'unknown_item', count(*) FROM l
            WHERE item_sk IS NULL OR item_sk NOT IN (SELECT i_item_sk FROM item) GROUP BY 1
  UNION ALL SELECT channel, 'null_customer', count(*) FROM l WHERE bill_customer_sk IS NULL GROUP BY 1
  UNION ALL SELECT channel, 'unknown_customer', count(*) FROM l
            WHERE bill_customer_sk IS NOT NULL AND bill_customer_sk NOT IN (SELECT c_customer_sk FROM customer_feed) GROUP BY 1
  UNION ALL SELECT channel, 'repeated', sum(n - 1) FROM (SELECT channel, order_number, sold_date_sk, item_sk, warehouse_sk, bill_customer_sk, quantity, sales_price, net_profit, loaded_at, count(*) AS n FROM l GROUP BY ALL) GROUP BY 1
  UNION ALL SELECT l.channel, 'late', count(*) FROM l JOIN date_dim d ON l.sold_date_sk = d.d_date_sk
            WHERE CAST(l.loaded_at AS DATE) - d.cal_dt >= 7 GROUP BY 1
)
SELECT g.channel, g."check", CAST(coalesce(f.n, 0) AS BIGINT) AS line_count
FROM grid g LEFT JOIN f ON f.channel = g.channel AND f."check" = g."check"
