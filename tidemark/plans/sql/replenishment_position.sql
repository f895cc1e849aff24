-- Latest stock, four weeks of sales and weeks of cover per item and warehouse.
WITH d AS (SELECT i.*, w.sold_wk_sk FROM inventory i JOIN ({{parts/calendar_weeks}}) w ON i.inv_date_sk = w.d_date_sk),
p AS (SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, max(inv_date_sk) AS latest_date_sk FROM d GROUP BY 1, 2),
q AS (SELECT p.*, (SELECT CAST(max(coalesce(inv_quantity_on_hand, 0)) AS BIGINT) FROM d
                   WHERE d.inv_item_sk = p.item_sk AND d.inv_warehouse_sk = p.warehouse_sk AND d.inv_date_sk = p.latest_date_sk) AS on_hand,
              (SELECT max(sold_wk_sk) FROM d WHERE d.inv_date_sk = p.latest_date_sk) AS s
      FROM p),
r AS (SELECT q.*, CAST(coalesce((SELECT sum(quantity) FROM ({{parts/usable_sales_lines}}) l
                                  WHERE l.item_sk = q.item_sk AND l.warehouse_sk = q.warehouse_sk
                                    AND l.sold_date_sk BETWEEN q.s - 21 AND q.s + 6), 0) AS BIGINT) AS recent_qty FROM q)
SELECT item_sk, warehouse_sk, latest_date_sk, on_hand, recent_qty, recent_qty / 4.0 AS avg_weekly_qty,
       CASE WHEN recent_qty / 4.0 > 0 THEN on_hand / (recent_qty / 4.0) END AS weeks_of_cover
FROM r
