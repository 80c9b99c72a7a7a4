WITH items AS (
  SELECT item_id::VARCHAR AS item_id,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM benchmark
), patterns AS (
  SELECT item_id, least(len(words), 10) AS size,
    unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
  FROM items WHERE len(words) > 0
), docs AS (
  SELECT doc_id,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
  SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM words
), sized AS (
  SELECT doc_id, place, array_to_string(ahead[1:size], ' ') AS passage
  FROM windows JOIN (SELECT DISTINCT size FROM patterns) ON size <= len(ahead)
), hits AS (
  SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM sized JOIN patterns USING (passage)
), found AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
  FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
