WITH rows AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT lang, source, doc, unnest(terms) AS term FROM rows),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sizes AS (SELECT lang, count(term) AS terms FROM (SELECT DISTINCT lang FROM rows) LEFT JOIN kept USING (lang) GROUP BY lang),
counted AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM rows),
every AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::hugeint AS n
          FROM groups g JOIN kept k USING (lang) LEFT JOIN counted c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
shares AS (SELECT lang, source, term, n, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * terms) AS p
           FROM every JOIN sizes USING (lang)),
whole AS (SELECT lang, term, sum(n)::hugeint AS n FROM every GROUP BY ALL),
general AS (SELECT lang, term, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang) + 2 * terms) AS q FROM whole JOIN sizes USING (lang)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
zeros AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, 0 AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source JOIN sizes s ON s.lang = a.lang AND s.terms = 0),
telling AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
            FROM shares JOIN general USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
           FROM (SELECT * FROM pairs UNION ALL SELECT * FROM zeros UNION ALL SELECT * FROM telling))
SELECT lang, source, part, item, value::bigint AS value, rank::int AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
