-- Items with negative total profit.
SELECT g.item_sk, i.i_product_name, g.total_profit, g.lines, g.loss_lines, CAST(g.loss_lines AS DOUBLE) / g.lines AS loss_share
FROM (SELECT item_sk, CAST(sum(net_profit) AS DECIMAL(18,2)) AS total_profit, count(*) AS lines,
             count(*) FILTER (WHERE net_profit < 0) AS loss_lines
      FROM ({{parts/usable_sales_lines}}) WHERE item_sk IS NOT NULL GROUP BY 1) g
LEFT JOIN item i ON i.i_item_sk = g.item_sk
WHERE g.total_profit < 0
