-- Usable lines dated below the mark left by earlier load days.
WITH l AS (SELECT *, CAST(loaded_at AS DATE) AS load_day FROM ({{parts/usable_sales_lines}})),
days AS (SELECT load_day, max(sold_date_sk) AS day_max FROM l GROUP BY 1),
marks AS (SELECT a.load_day, (SELECT max(b.day_max) FROM days b WHERE b.load_day < a.load_day) AS mark FROM days a)
SELECT l.channel, l.order_number, l.item_sk, l.warehouse_sk, l.sold_date_sk, l.quantity, l.loaded_at, m.mark
FROM l JOIN marks m ON l.load_day = m.load_day WHERE l.sold_date_sk < m.mark
