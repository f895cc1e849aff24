-- Landed lines that neither load nor are empty, with the reason.
WITH t AS (
  SELECT file_name, line_number, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt FROM inventory_landing
), f AS (SELECT *, string_split(txt, ',') AS p FROM t WHERE txt <> '')
SELECT file_name, line_number, line, CASE WHEN len(p) <> 4 THEN 'field_count' ELSE 'bad_field' END AS reason
FROM f
WHERE len(p) <> 4 OR NOT list_bool_and(list_transform(p, lambda x: regexp_full_match(trim(x, ' '), '(-?[0-9]{1,18})?')))
