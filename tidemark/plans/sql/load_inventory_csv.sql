-- Landed lines that load: four comma-separated fields, each empty or an integer of up to 18 digits.
WITH t AS (
  SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt FROM inventory_landing
), f AS (
  SELECT txt, string_split(txt, ',') AS p FROM t WHERE txt <> ''
), ok AS (
  SELECT p FROM f WHERE len(p) = 4
    AND list_bool_and(list_transform(p, lambda x: regexp_full_match(trim(x, ' '), '(-?[0-9]{1,18})?')))
)
SELECT CAST(nullif(trim(p[1], ' '), '') AS BIGINT) AS inv_date_sk, CAST(nullif(trim(p[2], ' '), '') AS BIGINT) AS inv_item_sk,
       CAST(nullif(trim(p[3], ' '), '') AS BIGINT) AS inv_warehouse_sk,
       CAST(nullif(trim(p[4], ' '), '') AS BIGINT) AS inv_quantity_on_hand
FROM ok
