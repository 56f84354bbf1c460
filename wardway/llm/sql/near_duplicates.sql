WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
    len(words) AS n_words
  FROM split
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
  ) AS shingle
  FROM placed
  QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM sized a JOIN sized b USING (shingle)
  GROUP BY one, other, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach (doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
  min(reached) AS component_id
FROM reach r
GROUP BY doc_id
