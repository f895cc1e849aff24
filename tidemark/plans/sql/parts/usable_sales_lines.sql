SELECT *, sales_price * quantity AS sales_amt FROM ({{parts/all_sales_lines}})
WHERE sold_date_sk IS NOT NULL AND quantity IS NOT NULL AND sales_price IS NOT NULL
