WITH letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
           FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5),
texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
                 regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
least AS (SELECT text, min(doc_id) AS first FROM texts GROUP BY text),
flags AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
checked AS (
  SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
         concat(CASE WHEN len(words) < 50 THEN 'A' END,
                CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
                CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' END,
                CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
                CASE WHEN doc_id > first THEN 'E' END) AS fails
  FROM texts JOIN least USING (text) LEFT JOIN flags USING (doc_id)),
counts AS (SELECT part, fails, good, toxic, count(*) AS n FROM checked GROUP BY ALL),
steps AS (SELECT filter_order, step::int AS step, filter_order[step] AS own, filter_order[1:step - 1] AS before
          FROM orders, (SELECT unnest(range(1, 6)) AS step)),
placed AS (SELECT *, contains(fails, own) AS failing, translate(fails, before, '') <> fails AS gone FROM counts, steps),
summed AS (
  SELECT part, filter_order, step, own, coalesce(sum(n) FILTER (NOT failing AND NOT gone), 0) AS kept, coalesce(sum(n) FILTER (failing AND NOT gone), 0) AS removed,
         coalesce(sum(n) FILTER (failing AND gone), 0) AS redundant, coalesce(sum(n) FILTER (fails = own), 0) AS unique_fails,
         coalesce(sum(n) FILTER (failing AND NOT gone AND good), 0) AS good_lost, coalesce(sum(n) FILTER (failing AND NOT gone AND toxic), 0) AS toxic_lost
  FROM placed GROUP BY ALL)
SELECT part, filter_order, step, kept::bigint AS kept, removed::bigint AS removed, redundant::bigint AS redundant, unique_fails::bigint AS unique_fails,
       good_lost::bigint AS good_lost, toxic_lost::bigint AS toxic_lost, (sum(removed) OVER (PARTITION BY part, own))::bigint AS shapley
FROM summed
