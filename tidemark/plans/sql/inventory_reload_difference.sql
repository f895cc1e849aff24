-- Stored against landed stock counts, compared by their sets of distinct quantities.
WITH landed AS ({{load_inventory_csv}}),
sides AS (
    SELECT inv_date_sk d, inv_item_sk i, inv_warehouse_sk w, 'old' AS side, list_sort(list(DISTINCT coalesce(CAST(inv_quantity_on_hand AS VARCHAR), 'none'))) AS q
    FROM inventory GROUP BY 1, 2, 3
    UNION ALL
    SELECT inv_date_sk, inv_item_sk, inv_warehouse_sk, 'new', list_sort(list(DISTINCT coalesce(CAST(inv_quantity_on_hand AS VARCHAR), 'none')))
    FROM landed GROUP BY 1, 2, 3
),
counts AS (SELECT d, i, w, count(*) AS n, min(side) AS side, min(q) = max(q) AS same FROM sides GROUP BY 1, 2, 3)
SELECT d AS inv_date_sk, count(*) FILTER (n = 1 AND side = 'new') AS added, count(*) FILTER (n = 2 AND NOT same) AS changed,
       count(*) FILTER (n = 2 AND same) AS unchanged, count(*) FILTER (n = 1 AND side = 'old') AS lost
FROM counts GROUP BY d
