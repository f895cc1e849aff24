-- Lines with a NULL date, quantity or price, and why.
SELECT channel, order_number, sold_date_sk, item_sk, warehouse_sk, quantity, sales_price, loaded_at,
       list_filter([CASE WHEN sold_date_sk IS NULL THEN 'null_date' END,
                    CASE WHEN quantity IS NULL THEN 'null_quantity' END,
                    CASE WHEN sales_price IS NULL THEN 'null_price' END], lambda x: x IS NOT NULL) AS reasons
FROM ({{parts/all_sales_lines}})
WHERE sold_date_sk IS NULL OR quantity IS NULL OR sales_price IS NULL
