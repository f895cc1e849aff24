-- Table sizes after one nightly run on empty targets.
SELECT 'customer_scd' AS table_name, count(*) AS row_count FROM ({{customer_history_scd2}})
UNION ALL SELECT 'customer_dim', count(*) FROM ({{customer_dim_current}})
UNION ALL SELECT 'daily_agg_sales', count(*) FROM ({{daily_sales_full}})
UNION ALL SELECT 'weekly_sales_inv', count(*) FROM ({{weekly_sales_inventory}})
