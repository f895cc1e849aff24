-- Per buying customer over usable lines.
SELECT bill_customer_sk, count(*) AS lines, count(DISTINCT (channel, order_number)) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amt) AS DECIMAL(18,2)) AS sales_amt,
       CAST(sum(net_profit) AS DECIMAL(18,2)) AS net_profit, min(sold_date_sk) AS first_sold_date_sk,
       max(sold_date_sk) AS last_sold_date_sk
FROM ({{parts/usable_sales_lines}}) WHERE bill_customer_sk IS NOT NULL GROUP BY 1
