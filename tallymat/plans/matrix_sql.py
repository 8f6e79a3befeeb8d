"""Reference SQL (DuckDB dialect) stating what the matrix jobs return.

Queries run over ``operand_cells``, ``problems`` and ``cell_lines`` registered
as views.  The full-grid products (tiles, fill) generate every output cell in
SQL and are meant for small inputs; the fill product states the
decomposition ``sum_k a*b = n f^2 + f (rowsum a' + colsum b') + a' x b'`` with
``a' = a - f`` on present cells, which equals the direct sum.
"""

_STORED = r"""
WITH kept AS (SELECT problem_id, tag, i, j, v FROM operand_cells WHERE tag IN ('0', '1')),
shapes AS (
  SELECT problem_id, m, n, p, coalesce(row_groups, 1)::BIGINT AS K, coalesce(col_groups, 1)::BIGINT AS L,
         (m + coalesce(row_groups, 1) - 1) // coalesce(row_groups, 1) AS rb,
         (p + coalesce(col_groups, 1) - 1) // coalesce(col_groups, 1) AS cb
  FROM problems),
bad AS (
  SELECT DISTINCT k.problem_id FROM kept k LEFT JOIN shapes s ON k.problem_id = s.problem_id
  WHERE s.m IS NULL OR k.v IS NULL
     OR NOT (k.i >= 0 AND k.j >= 0
             AND k.i < CASE WHEN k.tag = '0' THEN s.m ELSE s.n END
             AND k.j < CASE WHEN k.tag = '0' THEN s.n ELSE s.p END)),
valid AS (SELECT DISTINCT problem_id FROM operand_cells WHERE problem_id NOT IN (SELECT problem_id FROM bad)),
merged AS (
  SELECT problem_id, tag, i, j, product(v) AS v FROM kept
  WHERE problem_id IN (SELECT problem_id FROM valid) GROUP BY ALL),
a AS (SELECT problem_id, i, j AS k, v FROM merged WHERE tag = '0'),
b AS (SELECT problem_id, i AS k, j, v FROM merged WHERE tag = '1'),
prod AS (SELECT a.problem_id, a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.problem_id = b.problem_id AND a.k = b.k
         GROUP BY ALL)
"""

SPLIT_OPERANDS_SQL = """
SELECT problem_id, CASE WHEN tag = '0' THEN 'A' ELSE 'B' END AS operand, i, j, v
FROM operand_cells WHERE tag IN ('0', '1')"""

ASSIGN_TILES_SQL = _STORED + """
SELECT k.problem_id, k.tag, k.i, k.j, k.v,
       CASE WHEN k.tag = '0' THEN k.i // s.rb ELSE k.j // s.cb END AS tile,
       CASE WHEN k.tag = '0' THEN k.i % s.rb ELSE k.j % s.cb END AS "local"
FROM kept k JOIN shapes s ON k.problem_id = s.problem_id"""

MERGE_DUPLICATE_CELLS_SQL = """
SELECT problem_id, tag, i, j, CASE WHEN count(v) = count(*) THEN product(v) END AS v, count(*) AS n_rows
FROM operand_cells WHERE tag IN ('0', '1') GROUP BY ALL"""

OPERAND_VALIDATION_REPORT_SQL = _STORED + """
, c AS (SELECT o.*, s.m, s.n, s.p FROM operand_cells o JOIN shapes s USING (problem_id)),
per AS (
  SELECT problem_id, count(*) AS n_rows,
         count(*) FILTER (WHERE tag NOT IN ('0', '1')) AS n_foreign_tag,
         count(*) FILTER (WHERE tag IN ('0', '1') AND v IS NULL) AS n_null_value,
         count(*) FILTER (WHERE tag IN ('0', '1') AND NOT (i >= 0 AND j >= 0
              AND i < CASE WHEN tag = '0' THEN m ELSE n END
              AND j < CASE WHEN tag = '0' THEN n ELSE p END)) AS n_out_of_range
  FROM c GROUP BY problem_id),
rep AS (SELECT problem_id, sum(cnt - 1) AS n_repeated
        FROM (SELECT problem_id, tag, i, j, count(*) AS cnt FROM c WHERE tag IN ('0', '1') GROUP BY ALL)
        GROUP BY problem_id)
SELECT pr.problem_id, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_foreign_tag, 0)::BIGINT AS n_foreign_tag,
       coalesce(n_null_value, 0)::BIGINT AS n_null_value, coalesce(n_out_of_range, 0)::BIGINT AS n_out_of_range,
       coalesce(n_repeated, 0)::BIGINT AS n_repeated,
       coalesce(n_null_value, 0) = 0 AND coalesce(n_out_of_range, 0) = 0 AS valid
FROM problems pr LEFT JOIN per USING (problem_id) LEFT JOIN rep USING (problem_id)
WHERE pr.input_format = 'table'"""

MULTIPLY_STORED_PROBLEMS_SQL = _STORED + "SELECT problem_id, i, j, v FROM prod"

TOP_MATCHES_PER_ROW_SQL = _STORED + """
SELECT problem_id, i, rank::INTEGER AS rank, j, v
FROM (SELECT *, row_number() OVER (PARTITION BY problem_id, i ORDER BY v DESC, j) AS rank FROM prod) WHERE rank <= 10"""

HOT_PROBLEM_SKEW_PRODUCT_SQL = _STORED + "SELECT i, j, v FROM prod WHERE problem_id = 777"

OPERAND_ROW_COL_SUMS_SQL = _STORED + """
SELECT problem_id, 'A' AS operand, i AS k, sum(v) AS total, count(*) AS n_cells FROM a GROUP BY ALL
UNION ALL
SELECT problem_id, 'B' AS operand, j AS k, sum(v) AS total, count(*) AS n_cells FROM b GROUP BY ALL"""

PRODUCT_CHECKSUMS_SQL = _STORED + """
, t AS (SELECT ca.problem_id, sum(ca.s * rb.s) AS total
        FROM (SELECT problem_id, k, sum(v) AS s FROM a GROUP BY ALL) ca
        JOIN (SELECT problem_id, k, sum(v) AS s FROM b GROUP BY ALL) rb USING (problem_id, k)
        GROUP BY ca.problem_id),
nc AS (SELECT problem_id, count(*) AS n_cells FROM prod GROUP BY problem_id)
SELECT problem_id, coalesce(n_cells, 0)::BIGINT AS n_cells, coalesce(total, 0)::DOUBLE AS total
FROM valid LEFT JOIN nc USING (problem_id) LEFT JOIN t USING (problem_id)"""

PRODUCT_ROW_SUMS_SQL = _STORED + """
SELECT a.problem_id, a.i, sum(a.v * rb.s) AS total
FROM a JOIN (SELECT problem_id, k, sum(v) AS s FROM b GROUP BY ALL) rb USING (problem_id, k)
GROUP BY ALL"""

PRODUCT_TILE_TOTALS_SQL = _STORED + """
SELECT p.problem_id, p.i // s.rb AS row_tile, p.j // s.cb AS col_tile, count(*) AS n_cells, sum(p.v) AS total
FROM prod p JOIN shapes s USING (problem_id) GROUP BY ALL"""

OPERAND_POWER_SQL = _STORED + """
, sq AS (SELECT a.* FROM a JOIN shapes s USING (problem_id) WHERE s.m = s.n),
a2 AS (SELECT x.problem_id, x.i, y.k AS j, sum(x.v * y.v) AS v
       FROM sq x JOIN sq y ON x.problem_id = y.problem_id AND x.k = y.i GROUP BY ALL)
SELECT x.problem_id, x.i, y.j, sum(x.v * y.v) AS v
FROM a2 x JOIN a2 y ON x.problem_id = y.problem_id AND x.j = y.i GROUP BY ALL"""

MATMUL_FLOAT32_SQL = _STORED + """
, mf AS (
  SELECT problem_id, tag, i, j, product(v::FLOAT)::FLOAT AS v FROM kept
  WHERE problem_id IN (SELECT problem_id FROM valid) GROUP BY ALL),
af AS (SELECT problem_id, i, j AS k, v FROM mf WHERE tag = '0'),
bf AS (SELECT problem_id, i AS k, j, v FROM mf WHERE tag = '1')
SELECT af.problem_id, af.i, bf.j,
       list_reduce(list_prepend(0::FLOAT, list(af.v * bf.v ORDER BY af.k)), lambda s, x: s + x) AS v
FROM af JOIN bf ON af.problem_id = bf.problem_id AND af.k = bf.k GROUP BY ALL"""

MULTIPLY_STORED_TILED_SQL = _STORED + """
, vs AS (SELECT s.* FROM shapes s WHERE problem_id IN (SELECT problem_id FROM valid)),
abands AS (SELECT DISTINCT a.problem_id, a.i // s.rb AS r FROM a JOIN vs s USING (problem_id)),
bbands AS (SELECT DISTINCT b.problem_id, b.j // s.cb AS c FROM b JOIN vs s USING (problem_id)),
rows_ AS (SELECT problem_id, rb, cb, p, unnest(range(m)) AS i FROM vs),
grid AS (SELECT problem_id, i, unnest(range(p)) AS j, rb, cb FROM rows_)
SELECT g.problem_id, g.i, g.j, coalesce(pr.v, 0)::DOUBLE AS v
FROM grid g LEFT JOIN prod pr USING (problem_id, i, j)
WHERE EXISTS (SELECT 1 FROM abands x WHERE x.problem_id = g.problem_id AND x.r = g.i // g.rb)
   OR EXISTS (SELECT 1 FROM bbands y WHERE y.problem_id = g.problem_id AND y.c = g.j // g.cb)"""

MATMUL_FILLED_ABSENT_AS_ONE_SQL = _STORED + """
, vs AS (SELECT s.* FROM shapes s WHERE problem_id IN (SELECT problem_id FROM valid)),
a1 AS (SELECT problem_id, i, k, v - 1 AS v FROM a),
b1 AS (SELECT problem_id, k, j, v - 1 AS v FROM b),
p1 AS (SELECT a1.problem_id, a1.i, b1.j, sum(a1.v * b1.v) AS v FROM a1 JOIN b1 USING (problem_id, k) GROUP BY ALL),
rs AS (SELECT problem_id, i, sum(v) AS s FROM a1 GROUP BY ALL),
cs AS (SELECT problem_id, j, sum(v) AS s FROM b1 GROUP BY ALL),
rows_ AS (SELECT problem_id, n, p, unnest(range(m)) AS i FROM vs),
grid AS (SELECT problem_id, n, i, unnest(range(p)) AS j FROM rows_)
SELECT g.problem_id, g.i, g.j,
       (g.n + coalesce(rs.s, 0) + coalesce(cs.s, 0) + coalesce(p1.v, 0))::DOUBLE AS v
FROM grid g LEFT JOIN rs USING (problem_id, i) LEFT JOIN cs USING (problem_id, j)
LEFT JOIN p1 USING (problem_id, i, j)"""

_TEXT = r"""
WITH tp AS (SELECT * FROM problems WHERE input_format = 'text'),
shapes AS (
  SELECT problem_id, m, n, p, coalesce(row_groups, 1)::BIGINT AS K, coalesce(col_groups, 1)::BIGINT AS L,
         (m + coalesce(row_groups, 1) - 1) // coalesce(row_groups, 1) AS rb,
         (p + coalesce(col_groups, 1) - 1) // coalesce(col_groups, 1) AS cb
  FROM tp),
f AS (SELECT l.problem_id, l.path, l.line_no, l.line, string_split(l.line, ',') AS f, s.m, s.n, s.p
      FROM cell_lines l JOIN shapes s ON l.problem_id = s.problem_id),
c AS (
  SELECT *, regexp_matches(line, '^[\x00-\x20]*$') OR f[1] NOT IN ('0', '1') AS dropped,
         len(f) AS nf,
         regexp_matches(coalesce(f[2], ''), '^[0-9]+$') AND regexp_matches(coalesce(f[3], ''), '^[0-9]+$') AS idx_ok,
         regexp_matches(regexp_replace(coalesce(f[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                        '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS val_ok,
         TRY_CAST(f[2] AS BIGINT) AS ii, TRY_CAST(f[3] AS BIGINT) AS jj,
         TRY_CAST(regexp_replace(coalesce(f[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS vv
  FROM f),
cls AS (
  SELECT *, CASE WHEN dropped THEN 'dropped'
                 WHEN nf < 4 OR NOT idx_ok OR NOT val_ok OR ii IS NULL OR jj IS NULL
                   OR ii >= CASE WHEN f[1] = '0' THEN m ELSE n END
                   OR jj >= CASE WHEN f[1] = '0' THEN n ELSE p END THEN 'bad'
                 ELSE 'good' END AS status
  FROM c),
bad AS (SELECT DISTINCT problem_id FROM cls WHERE status = 'bad'),
merged AS (SELECT problem_id, f[1] AS tag, ii AS i, jj AS j, product(vv) AS v FROM cls
           WHERE status = 'good' AND problem_id NOT IN (SELECT problem_id FROM bad) GROUP BY ALL),
a AS (SELECT problem_id, i, j AS k, v FROM merged WHERE tag = '0'),
b AS (SELECT problem_id, i AS k, j, v FROM merged WHERE tag = '1'),
prod AS (SELECT a.problem_id, a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.problem_id = b.problem_id AND a.k = b.k
         GROUP BY ALL)
"""

TEXT_PROBLEM_VALIDATION_REPORT_SQL = _TEXT + """
, per AS (SELECT problem_id, count(*) AS n_lines, count(*) FILTER (WHERE status = 'dropped') AS n_dropped,
                 count(*) FILTER (WHERE status = 'bad') AS n_bad FROM cls GROUP BY problem_id),
rep AS (SELECT problem_id, sum(cnt - 1) AS n_repeated FROM
          (SELECT problem_id, f[1], ii, jj, count(*) AS cnt FROM cls WHERE status = 'good' GROUP BY ALL)
        GROUP BY problem_id)
SELECT tp.problem_id, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_dropped, 0)::BIGINT AS n_dropped,
       coalesce(n_bad, 0)::BIGINT AS n_bad, coalesce(n_repeated, 0)::BIGINT AS n_repeated,
       coalesce(n_bad, 0) = 0 AS valid
FROM tp LEFT JOIN per USING (problem_id) LEFT JOIN rep USING (problem_id)"""

MATRIX_MULTIPLY_NAIVE_SQL = _TEXT + "SELECT problem_id, i, j, v FROM prod"

MATRIX_MULTIPLY_TILED_SQL = _TEXT + """
, vs AS (SELECT s.* FROM shapes s WHERE problem_id NOT IN (SELECT problem_id FROM bad)),
abands AS (SELECT DISTINCT a.problem_id, a.i // s.rb AS r FROM a JOIN vs s USING (problem_id)),
bbands AS (SELECT DISTINCT b.problem_id, b.j // s.cb AS c FROM b JOIN vs s USING (problem_id)),
rows_ AS (SELECT problem_id, rb, cb, p, unnest(range(m)) AS i FROM vs),
grid AS (SELECT problem_id, i, unnest(range(p)) AS j, rb, cb FROM rows_)
SELECT g.problem_id, g.i, g.j, coalesce(pr.v, 0)::DOUBLE AS v
FROM grid g LEFT JOIN prod pr USING (problem_id, i, j)
WHERE EXISTS (SELECT 1 FROM abands x WHERE x.problem_id = g.problem_id AND x.r = g.i // g.rb)
   OR EXISTS (SELECT 1 FROM bbands y WHERE y.problem_id = g.problem_id AND y.c = g.j // g.cb)"""

GENERATE_OPERANDS_SQL = r"""
WITH s AS (SELECT problem_id, m, n, p, seed FROM problems WHERE seed IS NOT NULL),
cells AS (
  SELECT problem_id, seed, '0' AS tag, i, unnest(range(n)) AS j FROM (SELECT *, unnest(range(m)) AS i FROM s)
  UNION ALL
  SELECT problem_id, seed, '1' AS tag, i, unnest(range(p)) AS j FROM (SELECT *, unnest(range(n)) AS i FROM s))
SELECT problem_id, tag, i, j,
       (('0x' || substr(md5(concat_ws(',', seed, tag, i, j)), 1, 8))::BIGINT % 16)::DOUBLE AS v
FROM cells"""

GENERATE_AND_MULTIPLY_SQL = r"""
WITH g AS (""" + GENERATE_OPERANDS_SQL + r"""),
a AS (SELECT problem_id, i, j AS k, v FROM g WHERE tag = '0'),
b AS (SELECT problem_id, i AS k, j, v FROM g WHERE tag = '1')
SELECT a.problem_id, a.i, b.j, sum(a.v * b.v) AS v
FROM a JOIN b ON a.problem_id = b.problem_id AND a.k = b.k GROUP BY ALL"""

PARSE_OPERAND_LINES_SQL = r"""
WITH f AS (SELECT l.problem_id, l.path, l.line_no, l.line, string_split(l.line, ',') AS f, s.m, s.n, s.p
           FROM cell_lines l LEFT JOIN problems s ON l.problem_id = s.problem_id),
c AS (
  SELECT *, regexp_matches(line, '^[\x00-\x20]*$') OR f[1] NOT IN ('0', '1') AS dropped, len(f) AS nf,
         regexp_matches(coalesce(f[2], ''), '^[0-9]+$') AND regexp_matches(coalesce(f[3], ''), '^[0-9]+$') AS idx_ok,
         regexp_matches(regexp_replace(coalesce(f[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                        '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS val_ok,
         TRY_CAST(f[2] AS BIGINT) AS ii, TRY_CAST(f[3] AS BIGINT) AS jj,
         TRY_CAST(regexp_replace(coalesce(f[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS vv
  FROM f)
SELECT problem_id, path, line_no, f[1] AS tag, ii AS i, jj AS j, vv AS v FROM c
WHERE NOT dropped AND nf >= 4 AND idx_ok AND val_ok AND m IS NOT NULL AND ii IS NOT NULL AND jj IS NOT NULL
  AND ii < CASE WHEN f[1] = '0' THEN m ELSE n END AND jj < CASE WHEN f[1] = '0' THEN n ELSE p END"""

PRODUCT_METHOD_ADVICE_SQL = _STORED + """
, terms AS (SELECT x.problem_id, sum(x.c * y.c) AS join_terms
            FROM (SELECT problem_id, k, count(*) AS c FROM a GROUP BY ALL) x
            JOIN (SELECT problem_id, k, count(*) AS c FROM b GROUP BY ALL) y USING (problem_id, k) GROUP BY ALL),
counts AS (SELECT problem_id, count(*) FILTER (WHERE tag = '0') AS na, count(*) FILTER (WHERE tag = '1') AS nb
           FROM merged GROUP BY problem_id)
SELECT v.problem_id, coalesce(na, 0)::BIGINT AS n_cells_a, coalesce(nb, 0)::BIGINT AS n_cells_b,
       coalesce(join_terms, 0)::BIGINT AS join_terms, (s.m * s.n * s.p)::BIGINT AS dense_terms,
       CASE WHEN coalesce(join_terms, 0) * 100 > s.m * s.n * s.p AND coalesce(join_terms, 0) * 100 >= 1000000000
            THEN 'tiles' ELSE 'join' END AS method,
       greatest(1, ceil(s.m / greatest(64, floor(least(2000, 4000000 / s.n)))))::BIGINT AS row_bands,
       greatest(1, ceil(s.p / greatest(64, floor(least(2000, 4000000 / s.n)))))::BIGINT AS col_bands
FROM valid v JOIN shapes s USING (problem_id) LEFT JOIN counts USING (problem_id) LEFT JOIN terms USING (problem_id)"""

RUN_SUBMITTED_PROBLEMS_SQL = f"""
WITH kinds AS (SELECT problem_id, input_format = 'text' AS is_text FROM problems),
failed AS (
  SELECT true AS is_text, * FROM ({_TEXT} SELECT problem_id FROM bad)
  UNION ALL SELECT false, * FROM ({_STORED} SELECT problem_id FROM bad)),
totals AS (
  SELECT true AS is_text, * FROM ({_TEXT} SELECT problem_id, count(*) AS n_cells, sum(v) AS total FROM prod GROUP BY ALL)
  UNION ALL SELECT false, * FROM ({_STORED} SELECT problem_id, count(*) AS n_cells, sum(v) AS total FROM prod GROUP BY ALL))
SELECT k.problem_id, CASE WHEN f.problem_id IS NULL THEN 'done' ELSE 'failed' END AS status,
       CASE WHEN f.problem_id IS NULL THEN coalesce(t.n_cells, 0) END AS n_cells,
       CASE WHEN f.problem_id IS NULL THEN coalesce(t.total, 0) END::DOUBLE AS total
FROM kinds k LEFT JOIN failed f ON f.problem_id = k.problem_id AND f.is_text = k.is_text
LEFT JOIN totals t ON t.problem_id = k.problem_id AND t.is_text = k.is_text"""
