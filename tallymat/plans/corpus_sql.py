"""Reference SQL (DuckDB dialect) stating what the jobs of ``corpus_jobs`` return; the tests compare them."""

from tallymat.plans.text_sql import _FILES

WORD_INDEX_SQL = _FILES + r"""
SELECT word, file_id, byte_offset, count(*)::BIGINT AS cnt
FROM (SELECT file_id, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY ALL"""

DIRECTORY_SIMILARITY_SQL = _FILES + """
, c AS (SELECT job_dir, word, count(*)::DOUBLE AS cnt FROM toks GROUP BY ALL),
norms AS (SELECT job_dir, sum(cnt * cnt) AS square FROM c GROUP BY job_dir),
pairs AS (SELECT a.job_dir AS dir_a, b.job_dir AS dir_b, count(*)::BIGINT AS n_shared, sum(a.cnt * b.cnt) AS dot
          FROM c a JOIN c b ON a.word = b.word AND a.job_dir < b.job_dir GROUP BY ALL)
SELECT dir_a, dir_b, n_shared, dot, dot / (sqrt(a.square) * sqrt(b.square)) AS cosine
FROM pairs JOIN norms a ON a.job_dir = dir_a JOIN norms b ON b.job_dir = dir_b"""

DISTINCTIVE_WORDS_PER_DIRECTORY_SQL = _FILES + """
, c AS (SELECT job_dir, word, count(*)::DOUBLE AS a FROM toks GROUP BY ALL),
p AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY job_dir) AS n,
             sum(a) OVER () - sum(a) OVER (PARTITION BY job_dir) AS r FROM c),
e AS (SELECT *, n * (a + b) / (n + r) AS expected, r * (a + b) / (n + r) AS e2 FROM p),
s AS (SELECT *, 2 * (a * ln(a / expected) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / e2) END) AS score FROM e)
SELECT job_dir, word, a::BIGINT AS cnt, expected, score FROM s WHERE a > expected AND score >= 10.83"""

WORD_COLLOCATIONS_SQL = _FILES + r"""
, t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM line_toks WHERE n_tokens > 1),
pairs AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM t),
c AS (SELECT word, next_word, count(*)::DOUBLE AS a FROM pairs GROUP BY ALL),
p AS (SELECT *, sum(a) OVER (PARTITION BY word) AS f, sum(a) OVER (PARTITION BY next_word) AS s, sum(a) OVER () AS n FROM c),
o AS (SELECT *, f * s / n AS expected,
             [a, f - a, s - a, n - f - s + a] AS seen, [f * s, f * (n - s), (n - f) * s, (n - f) * (n - s)] AS products FROM p),
e AS (SELECT *, 2 * list_sum([CASE WHEN seen[k] > 0 THEN seen[k] * ln(seen[k] * n / products[k]) ELSE 0 END
                              FOR k IN [1, 2, 3, 4]]) AS score FROM o)
SELECT word, next_word, a::BIGINT AS cnt, expected, score FROM e WHERE a >= 2 AND a > expected AND score >= 10.83"""

WORD_BURSTS_PER_DAY_SQL = r"""
WITH m AS (SELECT arg_min({'event_time': event_time, 'line': line}, arrival_time) AS f FROM line_stream GROUP BY seq),
toks AS (SELECT f.event_time::DATE AS day, unnest(regexp_extract_all(f.line, '[^ \t\n\r\f]+')) AS word FROM m),
c AS (SELECT day, word, count(*)::DOUBLE AS a FROM toks GROUP BY ALL),
d AS (SELECT day, sum(a) AS n FROM c GROUP BY day),
p AS (SELECT c.*, n,
        coalesce((SELECT sum(o.a) FROM c o WHERE o.word = c.word AND o.day BETWEEN c.day - 7 AND c.day - 1), 0) AS b,
        (SELECT sum(o.n) FROM d o WHERE o.day BETWEEN c.day - 7 AND c.day - 1) AS r
      FROM c JOIN d USING (day)),
e AS (SELECT *, n * (a + b) / (n + r) AS expected, r * (a + b) / (n + r) AS e2 FROM p WHERE r > 0),
s AS (SELECT *, 2 * (a * ln(a / expected) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / e2) END) AS score FROM e)
SELECT day, word, a::BIGINT AS cnt, b::BIGINT AS cnt_before, score FROM s WHERE a > expected AND score >= 10.83"""
