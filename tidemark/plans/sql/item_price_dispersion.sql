-- Selling price spread per item against its list price.
SELECT l.item_sk, min(l.sales_price) AS min_price, max(l.sales_price) AS max_price,
       count(DISTINCT l.sales_price) AS price_points, max(i.i_current_price) AS list_price,
       count(*) FILTER (WHERE l.sales_price < i.i_current_price) AS below_list_lines
FROM ({{parts/usable_sales_lines}}) l LEFT JOIN item i ON i.i_item_sk = l.item_sk
WHERE l.item_sk IS NOT NULL GROUP BY 1
