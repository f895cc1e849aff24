-- Distinct item keys against item rows.
SELECT count(DISTINCT i_item_sk) AS individual_items, count(*) AS total_items FROM item
