-- Usable lines by an attribute of the buyer in the current customer dimension.
SELECT ca_state, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(sum(l.sales_amt) AS DECIMAL(18,2)) AS sales_amt, count(DISTINCT c.c_customer_sk) AS customers
FROM ({{parts/usable_sales_lines}}) l LEFT JOIN ({{customer_dim_current}}) c ON l.bill_customer_sk = c.c_customer_sk
GROUP BY ca_state
