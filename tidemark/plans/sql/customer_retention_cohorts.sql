-- Customers of each first-purchase month who buy again in later months.
WITH bought AS (
    SELECT bill_customer_sk AS c, CAST(date_trunc('month', cal_dt) AS DATE) AS m, sales_price * quantity AS amt
    FROM ({{parts/all_sales_lines}}) JOIN date_dim ON d_date_sk = sold_date_sk
    WHERE bill_customer_sk IS NOT NULL AND sales_price IS NOT NULL AND quantity > 0
),
firsts AS (SELECT c, min(m) AS cohort FROM bought GROUP BY c),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT cohort AS cohort_month, date_diff('month', cohort, m) AS months_since, count(DISTINCT c) AS customers, n AS cohort_size,
       count(DISTINCT c) / n AS retention, CAST(sum(amt) AS DECIMAL(18,2)) AS sales_amt
FROM bought JOIN firsts USING (c) JOIN sizes USING (cohort)
GROUP BY cohort, m, n
