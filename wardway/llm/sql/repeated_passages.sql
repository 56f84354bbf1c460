WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
  SELECT *, IF(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
  FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
  SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
  FROM windows
), marked AS (
  SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (WHERE gone) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
