"""Plain DuckDB statements of what two corpus queries return. The tests hold them to these."""

REPEATED_PASSAGE_DIGESTS = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
  SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS passage
  FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
  SELECT *, count(passage) OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
  FROM windows
), judged AS (
  SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH split AS (
  SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), placed AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), filled AS (
  SELECT doc_id, place, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content,
         len(regexp_extract_all(line, '[^\x20\x09-\x0D\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+'
                                      || '|[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]{1,2}')) AS words
  FROM placed
  WHERE content <> ''
), runs AS (
  SELECT doc_id, width, place AS first_line, max(place) OVER ahead AS last_line,
         list(content) OVER ahead AS run, sum(words) OVER ahead AS words
  FROM filled, range(1, 4) AS widths(width)
  WINDOW ahead AS (
    PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
  )
), later AS (
  FROM runs
  WHERE len(run) = width AND (width = 3 OR words >= 6)
  QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), doomed AS (
  SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS place, true AS removed
  FROM later
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), min(text[:0]))
         AS text,
       count(removed) AS n_removed_lines
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN doomed USING (doc_id, place)
GROUP BY doc_id
"""
