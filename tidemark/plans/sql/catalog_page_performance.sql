-- Sales per catalog page; the row without a page holds the lines whose page is unknown.
WITH link AS (SELECT DISTINCT csp_order_number, csp_item_sk, csp_catalog_page_sk FROM catalog_sales_page),
lines AS (
    SELECT p.*, s.*, cs_sales_price * cs_quantity AS amt
    FROM catalog_sales s
    LEFT JOIN link ON csp_order_number = cs_order_number AND csp_item_sk = cs_item_sk
    LEFT JOIN catalog_page p ON cp_catalog_page_sk = csp_catalog_page_sk
    WHERE cs_sold_date_sk IS NOT NULL AND cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
)
SELECT p.cp_catalog_page_sk AS catalog_page_sk, p.cp_catalog_number AS catalog_number,
       p.cp_catalog_page_number AS catalog_page_number, p.cp_department AS department,
       count(cs_order_number) AS lines, count(DISTINCT cs_order_number) AS orders,
       CAST(coalesce(sum(cs_quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS sales_amt,
       CAST(sum(cs_net_profit) AS DECIMAL(18,2)) AS net_profit,
       count(*) FILTER (cs_sold_date_sk < p.cp_start_date_sk OR cs_sold_date_sk > p.cp_end_date_sk) AS outside_lines
FROM catalog_page p FULL JOIN lines l ON l.cp_catalog_page_sk = p.cp_catalog_page_sk
GROUP BY 1, 2, 3, 4
