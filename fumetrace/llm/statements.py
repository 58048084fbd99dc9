"""Reference implementations of three queries in plain DuckDB SQL over the corpus tables. They favour clarity over scalability."""

_ASCII_LOWER_TEMPLATE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_EXPR = rf"regexp_extract_all({_ASCII_LOWER_TEMPLATE.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
  SELECT page_id, regexp_extract({_ASCII_LOWER_TEMPLATE.format("url")}, '://([^/?#]*)', 1) AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
  SELECT item_id, width, unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS passage
  FROM items WHERE width > 0
), passages AS (
  SELECT doc_id,
         unnest([{{'place': i, 'passage': words[i + 1 : i + width]}} FOR i IN range(len(words) - width + 1)]) AS p
  FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(p.place, p.place + width)) AS word
  FROM passages JOIN windows ON p.passage = windows.passage
), found AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
         string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all({_ASCII_LOWER_TEMPLATE.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
         unnest([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
  SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
  SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
  HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
