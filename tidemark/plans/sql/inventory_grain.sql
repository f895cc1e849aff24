-- Stock rows per date and item.
SELECT inv_date_sk, inv_item_sk, count(*) AS counting FROM inventory GROUP BY 1, 2
