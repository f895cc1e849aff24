-- Row counts of the three published copies, equal to their sources.
SELECT 'item_dim' AS table_name, count(*) AS row_count FROM item
UNION ALL SELECT 'warehouse_dim', count(*) FROM warehouse
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
