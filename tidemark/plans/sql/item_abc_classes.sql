-- Items by falling revenue with the share of all revenue up to each.
WITH i AS (
    SELECT item_sk, CAST(sum(sales_amt) AS DECIMAL(18,2)) AS sales_amt FROM ({{parts/usable_sales_lines}})
    WHERE item_sk IS NOT NULL GROUP BY 1 HAVING sum(sales_amt) > 0
),
r AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(sales_amt) OVER w AS running, sum(sales_amt) OVER () AS total
    FROM i WINDOW w AS (ORDER BY sales_amt DESC, item_sk ROWS UNBOUNDED PRECEDING)
)
SELECT item_sk, revenue_rank, sales_amt, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (running - sales_amt) * 100 < total * 80 THEN 'A' WHEN (running - sales_amt) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
