"""Reference SQL (DuckDB dialect) stating what the text jobs return.

Each constant is a query over tables registered as views under their names
(``text_files``, ``documents``).  The tests run it with DuckDB and compare with
the Spark job of the same name.  DuckDB's regular expressions and string
ordering work on UTF-8 like Spark's, and ``strlen`` counts bytes.
"""

# Shared prefix: files once per id, tokens, lines with their ends.
_FILES = r"""
WITH files AS (SELECT DISTINCT ON (file_id) file_id, job_dir, body FROM text_files),
toks AS (
  SELECT file_id, job_dir, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM files),
counts AS (SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word),
pieces AS (
  SELECT file_id, job_dir,
         unnest(regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS piece,
         generate_subscripts(regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'), 1) - 1 AS line_no
  FROM files),
lines AS (
  SELECT file_id, job_dir, line_no::BIGINT AS line_no,
         regexp_replace(piece, '(\r\n|\r|\n)$', '') AS line,
         coalesce(sum(strlen(piece)) OVER (PARTITION BY file_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS byte_offset
  FROM pieces),
line_toks AS (
  SELECT *, len(regexp_extract_all(line, '[^ \t\n\r\f]+'))::BIGINT AS n_tokens FROM lines)
"""

READ_TEXT_LINES_SQL = _FILES + "SELECT file_id, line_no, line FROM lines"

LINES_WITH_BYTE_OFFSETS_SQL = _FILES + "SELECT file_id, line_no, byte_offset, line FROM lines"

TOKENS_PER_LINE_SQL = _FILES + "SELECT file_id, line_no, byte_offset, n_tokens FROM line_toks"

TOKENS_BY_LINE_OFFSET_SQL = _FILES + """
SELECT byte_offset, sum(n_tokens)::BIGINT AS n_tokens,
       row_number() OVER (ORDER BY byte_offset::VARCHAR) AS pos
FROM line_toks WHERE n_tokens > 0 GROUP BY byte_offset"""

TOKENS_BY_LINE_OFFSET_NUMERIC_SQL = _FILES + """
SELECT byte_offset, sum(n_tokens)::BIGINT AS n_tokens,
       row_number() OVER (ORDER BY byte_offset) AS pos
FROM line_toks WHERE n_tokens > 0 GROUP BY byte_offset"""

TOKENS_BY_LINE_OFFSET_PER_DIRECTORY_SQL = _FILES + """
SELECT job_dir, byte_offset, sum(n_tokens)::BIGINT AS n_tokens,
       row_number() OVER (PARTITION BY job_dir ORDER BY byte_offset::VARCHAR) AS pos
FROM line_toks WHERE n_tokens > 0 GROUP BY job_dir, byte_offset"""

TOKENIZE_FILES_SQL = r"""
WITH files AS (SELECT DISTINCT ON (file_id) file_id, body FROM text_files)
SELECT file_id, (generate_subscripts(regexp_extract_all(body, '[^ \t\n\r\f]+'), 1) - 1)::BIGINT AS tok_no,
       unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word
FROM files"""

WORD_COUNT_BY_WORD_SQL = _FILES + """
SELECT word, cnt, row_number() OVER (ORDER BY word) AS pos FROM counts"""

WORD_HISTOGRAM_BY_WORD_SQL = _FILES + """
SELECT cnt, word, row_number() OVER (ORDER BY word) AS pos FROM counts"""

STORE_WORD_COUNTS_SQL = _FILES + "SELECT word, cnt FROM counts"

WORD_HISTOGRAM_BY_FREQUENCY_SQL = _FILES + """
SELECT cnt, word, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM counts"""

WORD_HISTOGRAM_SHARDED_SQL = _FILES + """
SELECT (cnt % 3)::INTEGER AS shard, cnt, word,
       row_number() OVER (PARTITION BY cnt % 3 ORDER BY cnt DESC, word) AS pos FROM counts"""

WORD_COUNT_PER_DIRECTORY_SQL = _FILES + """
SELECT job_dir, word, count(*)::BIGINT AS cnt FROM toks GROUP BY job_dir, word"""

TOP_WORDS_PER_DIRECTORY_SQL = _FILES + """
SELECT job_dir, rank::INTEGER AS rank, word, cnt FROM (
  SELECT job_dir, word, count(*)::BIGINT AS cnt,
         row_number() OVER (PARTITION BY job_dir ORDER BY count(*) DESC, word) AS rank
  FROM toks GROUP BY job_dir, word) WHERE rank <= 10"""

SORTED_HISTOGRAM_PER_DIRECTORY_SQL = _FILES + """
SELECT job_dir, count(*)::BIGINT AS cnt, word,
       row_number() OVER (PARTITION BY job_dir ORDER BY count(*) DESC, word) AS pos
FROM toks GROUP BY job_dir, word"""

DISTINCT_WORDS_PER_DIRECTORY_SQL = _FILES + """
SELECT f.job_dir, count(*)::BIGINT AS n_files,
       coalesce(sum(len(regexp_extract_all(f.body, '[^ \t\n\r\f]+'))), 0)::BIGINT AS n_tokens,
       coalesce(any_value(d.n_distinct), 0)::BIGINT AS n_distinct
FROM files f LEFT JOIN (SELECT job_dir, count(DISTINCT word) AS n_distinct FROM toks GROUP BY job_dir) d
  ON f.job_dir = d.job_dir
GROUP BY f.job_dir"""

FILE_STATISTICS_SQL = _FILES + """
SELECT f.file_id, f.job_dir,
       (SELECT count(*) FROM lines l WHERE l.file_id = f.file_id)::BIGINT AS n_lines,
       coalesce(len(regexp_extract_all(f.body, '[^ \t\n\r\f]+')), 0)::BIGINT AS n_tokens,
       coalesce(len(list_distinct(regexp_extract_all(f.body, '[^ \t\n\r\f]+'))), 0)::BIGINT AS n_distinct,
       coalesce(strlen(f.body), 0)::BIGINT AS n_bytes
FROM files f"""

WORD_DOCUMENT_FREQUENCY_SQL = _FILES + """
SELECT word, count(DISTINCT file_id)::BIGINT AS n_files, count(*)::BIGINT AS cnt FROM toks GROUP BY word"""

WORD_COUNT_FREQUENCY_PROFILE_SQL = _FILES + """
SELECT cnt, count(*)::BIGINT AS n_words FROM counts GROUP BY cnt"""

# The documents table: each row is one text.
_DOCUMENTS = r"""
WITH toks AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents),
counts AS (SELECT word, count(*)::BIGINT AS cnt FROM toks GROUP BY word),
pieces AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS piece,
         generate_subscripts(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'), 1) AS line_no
  FROM documents),
lines AS (
  SELECT regexp_replace(piece, '(\r\n|\r|\n)$', '') AS line,
         coalesce(sum(strlen(piece)) OVER (PARTITION BY doc_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS byte_offset
  FROM pieces)
"""

WORD_HISTOGRAM_DOCUMENTS_SQL = _DOCUMENTS + """
SELECT cnt, word, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM counts"""

TOKENS_BY_LINE_OFFSET_DOCUMENTS_SQL = _DOCUMENTS + """
SELECT byte_offset, sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+')))::BIGINT AS n_tokens,
       row_number() OVER (ORDER BY byte_offset::VARCHAR) AS pos
FROM lines WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) > 0 GROUP BY byte_offset"""
