-- Item pairs sharing at least ten orders.
WITH oi AS (SELECT DISTINCT channel, order_number, item_sk FROM ({{parts/usable_sales_lines}}) WHERE item_sk IS NOT NULL)
SELECT a.item_sk AS item_a, b.item_sk AS item_b, count(*) AS orders
FROM oi a JOIN oi b ON a.channel = b.channel AND a.order_number = b.order_number AND a.item_sk < b.item_sk
GROUP BY 1, 2 HAVING count(*) >= 10
