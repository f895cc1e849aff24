-- Orders per channel and line count.
SELECT channel, order_lines, count(*) AS orders
FROM (SELECT channel, order_number, count(*) AS order_lines FROM ({{parts/all_sales_lines}}) GROUP BY 1, 2) GROUP BY 1, 2
