-- Changes between successive stock counts against the units sold between them.
WITH lines AS ({{parts/all_sales_lines}}),
counts AS (
    SELECT inv_item_sk, inv_warehouse_sk, inv_date_sk, max(inv_quantity_on_hand) AS qty
    FROM inventory WHERE inv_quantity_on_hand IS NOT NULL GROUP BY 1, 2, 3
),
steps AS (
    SELECT *, lag(inv_date_sk) OVER w AS from_sk, lag(qty) OVER w AS opening
    FROM counts WINDOW w AS (PARTITION BY inv_item_sk, inv_warehouse_sk ORDER BY inv_date_sk)
),
sold AS (
    SELECT inv_item_sk, inv_warehouse_sk, inv_date_sk, from_sk, opening, qty, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS sold_qty
    FROM steps LEFT JOIN lines ON item_sk = inv_item_sk AND warehouse_sk = inv_warehouse_sk AND sold_date_sk > from_sk
                              AND sold_date_sk <= inv_date_sk AND quantity IS NOT NULL AND sales_price IS NOT NULL
    WHERE from_sk IS NOT NULL GROUP BY ALL
)
SELECT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, from_sk AS from_date_sk, inv_date_sk AS to_date_sk,
       opening AS opening_qty, qty AS closing_qty, sold_qty, qty - opening + sold_qty AS implied_receipts
FROM sold
