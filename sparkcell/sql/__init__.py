"""DuckDB statements (DuckDB dialect) of what several jobs return.

Each constant is a complete query over the input tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
Spark results with them.
"""

from __future__ import annotations

# Valid count rows settled to the latest delivery per (cell, gene, layer).
MERGED_COUNTS = """
WITH valid AS (
  SELECT u.* FROM umi_counts u
  WHERE u.value IS NOT NULL AND u.value >= 0
    AND u.cell_idx IN (SELECT cell_idx FROM cell_barcodes)
    AND u.gene_idx IN (SELECT gene_idx FROM gene_annotations)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cell_idx, gene_idx, layer
                               ORDER BY loaded_at DESC, value DESC) AS rn
  FROM valid
)
SELECT cell_idx, gene_idx, layer, value, sample_id, loaded_at FROM ranked WHERE rn = 1
"""


def _layer_entries(layer: str) -> str:
    return f"""
  SELECT cell_idx, gene_idx, value FROM ({MERGED_COUNTS}) m
  WHERE layer = '{layer}' AND value != 0"""


COUNT_MATRIX = f"""
WITH e AS ({_layer_entries('counts')})
SELECT e.cell_idx, c.cell_id, e.gene_idx, g.gene_id, e.value
FROM e JOIN cell_barcodes c USING (cell_idx) JOIN gene_annotations g USING (gene_idx)
"""

# Stripped, non-blank list lines (copies of a raw line count once).
_LIST_LINES = """
  SELECT list_name, line_no, cell_id FROM (
    SELECT DISTINCT list_name, line_no,
           regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS cell_id
    FROM cell_lists) s
  WHERE length(cell_id) > 0"""

READ_CELL_LIST = f"""
WITH l AS ({_LIST_LINES})
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY line_no) - 1 AS pos, cell_id
FROM l
"""

RESOLVE_CELL_LIST = f"""
WITH l AS ({_LIST_LINES}),
firsts AS (SELECT list_name, cell_id, min(line_no) AS first_line FROM l GROUP BY ALL),
matched AS (SELECT * FROM firsts WHERE cell_id IN (SELECT cell_id FROM cell_barcodes)),
ranked AS (SELECT list_name, cell_id,
                  row_number() OVER (PARTITION BY list_name ORDER BY first_line) - 1 AS pos
           FROM matched)
SELECT r.list_name, r.pos, c.cell_idx, c.cell_id
FROM ranked r JOIN cell_barcodes c USING (cell_id)
"""

CELL_LIST_PROBLEMS = f"""
WITH l AS ({_LIST_LINES}),
firsts AS (SELECT list_name, cell_id, min(line_no) AS first_line FROM l GROUP BY ALL),
per_id AS (SELECT cell_id, count(*) AS n FROM cell_barcodes GROUP BY 1),
tagged AS (
  SELECT l.list_name, l.line_no, l.cell_id,
         CASE WHEN p.n IS NULL THEN 'unknown'
              WHEN l.line_no > f.first_line THEN 'repeated'
              WHEN p.n > 1 THEN 'ambiguous' END AS problem
  FROM l JOIN firsts f USING (list_name, cell_id) LEFT JOIN per_id p USING (cell_id))
SELECT * FROM tagged WHERE problem IS NOT NULL
"""


def _kept(list_name: str) -> str:
    return f"SELECT * FROM ({RESOLVE_CELL_LIST}) k WHERE list_name = '{list_name}'"


NORMALIZE_JOB = f"""
WITH kept AS ({_kept('qc_pass')}),
x AS (SELECT * FROM ({_layer_entries('counts')}) e
      WHERE cell_idx IN (SELECT cell_idx FROM kept)),
tot AS (SELECT cell_idx, sum(value) AS t FROM x GROUP BY 1)
SELECT k.pos AS cell_pos, x.cell_idx, x.gene_idx, ln(1 + 10000 * x.value / tot.t) AS value
FROM x JOIN tot USING (cell_idx) JOIN kept k USING (cell_idx)
"""

NORMALIZE_TOTAL = f"""
WITH x AS ({_layer_entries('counts')}),
tot AS (SELECT cell_idx, sum(value) AS t FROM x GROUP BY 1)
SELECT x.cell_idx, x.gene_idx, 10000 * x.value / tot.t AS value
FROM x JOIN tot USING (cell_idx)
"""


def pearson_scores(n_top: int = 2000, theta: float = 100.0) -> str:
    """Dense analytic Pearson residual variance of the kept cells' raw counts."""
    return f"""
WITH kept AS ({_kept('qc_pass')}),
x AS (SELECT * FROM ({_layer_entries('counts')}) e
      WHERE cell_idx IN (SELECT cell_idx FROM kept)),
nn AS (SELECT count(*)::DOUBLE AS n FROM kept),
tc AS (SELECT cell_idx, sum(value) AS t FROM x GROUP BY 1),
allc AS (SELECT k.cell_idx, coalesce(tc.t, 0) AS t FROM kept k LEFT JOIN tc USING (cell_idx)),
tg AS (SELECT gene_idx, sum(value) AS tg FROM x GROUP BY 1),
tt AS (SELECT sum(value) AS tt FROM x),
dense AS (
  SELECT c.cell_idx, g.gene_idx, coalesce(x.value, 0) AS v, c.t, coalesce(tg.tg, 0) AS tg
  FROM allc c CROSS JOIN gene_annotations g
  LEFT JOIN tg ON tg.gene_idx = g.gene_idx
  LEFT JOIN x ON x.cell_idx = c.cell_idx AND x.gene_idx = g.gene_idx),
z AS (
  SELECT gene_idx,
         CASE WHEN t = 0 OR tg = 0 THEN 0.0
              ELSE greatest(-sqrt(n), least(sqrt(n),
                   (v - t * tg / tt) / sqrt(t * tg / tt + (t * tg / tt) * (t * tg / tt) / {theta})))
         END AS z
  FROM dense, tt, nn),
s AS (SELECT gene_idx, var_pop(z) AS residual_variance FROM z GROUP BY 1)
SELECT s.gene_idx, g.gene_id, s.residual_variance,
       row_number() OVER (ORDER BY round(s.residual_variance, 12) DESC, s.gene_idx) AS rank,
       row_number() OVER (ORDER BY round(s.residual_variance, 12) DESC, s.gene_idx) <= {n_top}
         AS selected
FROM s JOIN gene_annotations g USING (gene_idx)
"""


PEARSON_RESIDUAL_VARIANCE = pearson_scores()

# Count rows that cannot enter the matrix, with the first failing rule.
QUARANTINED_COUNTS = """
SELECT u.cell_idx, u.gene_idx, u.value, u.layer, u.sample_id, u.sequenced_at, u.loaded_at,
       CASE WHEN u.value IS NULL THEN 'null_value'
            WHEN u.value < 0 THEN 'negative_value'
            WHEN u.cell_idx NOT IN (SELECT cell_idx FROM cell_barcodes) THEN 'unknown_cell'
            WHEN u.gene_idx NOT IN (SELECT gene_idx FROM gene_annotations) THEN 'unknown_gene'
       END AS reason
FROM umi_counts u
WHERE u.value IS NULL OR u.value < 0
   OR u.cell_idx NOT IN (SELECT cell_idx FROM cell_barcodes)
   OR u.gene_idx NOT IN (SELECT gene_idx FROM gene_annotations)
"""

AXIS_IDS = """
SELECT 'cell' AS axis, cell_idx AS idx, row_number() OVER (ORDER BY cell_idx) - 1 AS pos,
       coalesce(cell_id, 'cell_' || CAST(row_number() OVER (ORDER BY cell_idx) - 1 AS VARCHAR)) AS id
FROM cell_barcodes
UNION ALL
SELECT 'gene', gene_idx, row_number() OVER (ORDER BY gene_idx) - 1,
       coalesce(gene_id, 'gene_' || CAST(row_number() OVER (ORDER BY gene_idx) - 1 AS VARCHAR))
FROM gene_annotations
"""

FEATURE_TABLE = """
SELECT pos, idx AS gene_idx, id, id AS name, 'Gene Expression' AS feature_type, '' AS genome
FROM (""" + AXIS_IDS + """) a WHERE axis = 'gene'
"""

GENE_DETECTION = f"""
WITH e AS ({_layer_entries('counts')}),
g AS (SELECT gene_idx, count(*) AS n_cells, sum(value) AS total FROM e GROUP BY 1),
n AS (SELECT count(*)::DOUBLE AS n FROM cell_barcodes)
SELECT a.gene_idx, a.gene_id, coalesce(g.n_cells, 0) AS n_cells, coalesce(g.total, 0.0) AS total,
       coalesce(g.total, 0.0) / n.n AS mean
FROM gene_annotations a LEFT JOIN g USING (gene_idx), n
"""

CELL_QC = f"""
WITH c AS (SELECT cell_idx, sum(value) AS t, count(*) AS k FROM ({_layer_entries('counts')}) e
           GROUP BY 1),
u AS (SELECT cell_idx, sum(value) AS t FROM ({_layer_entries('unspliced')}) e GROUP BY 1)
SELECT b.cell_idx, b.sample_id, coalesce(c.t, 0.0) AS total_counts, coalesce(c.k, 0) AS n_genes,
       coalesce(u.t, 0.0) AS unspliced_total
FROM cell_barcodes b LEFT JOIN c USING (cell_idx) LEFT JOIN u USING (cell_idx)
"""

LATE_ROWS = """
SELECT sample_id, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sequenced_at) > 604800000000) AS n_late,
       (count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sequenced_at) > 604800000000))::DOUBLE
         / count(*) AS late_share,
       max(loaded_at) AS last_loaded_at
FROM umi_counts GROUP BY 1
"""

CELL_VECTORS = f"""
WITH e AS ({_layer_entries('counts')}),
v AS (SELECT cell_idx, list(gene_idx ORDER BY gene_idx) AS genes,
             list(value ORDER BY gene_idx) AS vals FROM e GROUP BY 1)
SELECT b.cell_idx, coalesce(v.genes, []::BIGINT[]) AS genes, coalesce(v.vals, []::DOUBLE[]) AS vals
FROM cell_barcodes b LEFT JOIN v USING (cell_idx)
"""

# Embedding rows usable as points: 16 finite values, a known cell, one distinct vector.
_VALID_POINTS = """
  WITH ok AS (
    SELECT * FROM cell_embeddings
    WHERE coords IS NOT NULL AND len(coords) = 16
      AND list_bool_and(list_transform(coords, lambda x: x IS NOT NULL AND isfinite(x)))
      AND cell_idx IN (SELECT cell_idx FROM cell_barcodes)),
  per AS (SELECT cell_idx, count(DISTINCT coords) AS nv, min(cell_id) AS cell_id,
                 any_value(coords) AS coords FROM ok GROUP BY 1)
  SELECT cell_idx, cell_id, coords FROM per WHERE nv = 1"""

EMBEDDING_PROBLEMS = """
WITH t AS (
  SELECT e.*, CASE WHEN coords IS NULL THEN 'null_coords'
                   WHEN len(coords) != 16 THEN 'wrong_length'
                   WHEN NOT coalesce(list_bool_and(list_transform(coords,
                        lambda x: x IS NOT NULL AND isfinite(x))), false) THEN 'non_finite'
                   WHEN cell_idx NOT IN (SELECT cell_idx FROM cell_barcodes) THEN 'unknown_cell'
              END AS r
  FROM cell_embeddings e),
v AS (SELECT cell_idx, count(DISTINCT coords) AS nv FROM t WHERE r IS NULL GROUP BY 1)
SELECT t.cell_idx, t.cell_id,
       coalesce(t.r, CASE WHEN v.nv > 1 THEN 'conflicting' END) AS reason
FROM t LEFT JOIN v USING (cell_idx)
WHERE coalesce(t.r, CASE WHEN v.nv > 1 THEN 'conflicting' END) IS NOT NULL
"""

EMBEDDING_ENTRIES = f"""
WITH p AS ({_VALID_POINTS})
SELECT cell_idx, CAST(d - 1 AS INTEGER) AS dim, coords[d] AS value
FROM p, range(1, 17) r(d) WHERE coords[d] != 0
"""


def exact_knn(k: int = 15) -> str:
    """Brute-force neighbours of the valid points (k counts the point itself)."""
    return f"""
WITH p AS ({_VALID_POINTS}),
n AS (SELECT count(*) AS n FROM p),
kk AS (SELECT CASE WHEN {k} > n THEN 1 + n // 2 ELSE {k} END AS k FROM n),
d AS (
  SELECT a.cell_idx AS src, b.cell_idx AS dst,
         sqrt(list_sum(list_transform(range(1, 17), lambda i: (a.coords[i] - b.coords[i]) ^ 2)))
           AS distance
  FROM p a JOIN p b ON a.cell_idx != b.cell_idx),
r AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS rank FROM d)
SELECT src, CAST(rank AS INTEGER) AS rank, dst, distance FROM r, kk WHERE rank <= kk.k - 1
"""


KNN_EXACT = exact_knn()

GAUSS_WEIGHTS = f"""
WITH nn AS ({KNN_EXACT}),
s AS (SELECT src, median(distance * distance) AS s2 FROM nn GROUP BY 1),
pairs AS (SELECT src, dst, distance FROM nn
          UNION SELECT dst AS src, src AS dst, distance FROM nn),
w AS (
  SELECT p.src, p.dst,
         CASE WHEN si.s2 + sj.s2 = 0 THEN CASE WHEN p.distance = 0 THEN 1.0 ELSE 0.0 END
              ELSE sqrt(2 * sqrt(si.s2) * sqrt(sj.s2) / (si.s2 + sj.s2))
                   * exp(-(p.distance * p.distance) / (si.s2 + sj.s2)) END AS weight
  FROM (SELECT src, dst, min(distance) AS distance FROM pairs GROUP BY ALL) p
  JOIN s si ON si.src = p.src JOIN s sj ON sj.src = p.dst)
SELECT src, dst, weight FROM w WHERE weight > 0
"""

_ATTRS = ["format_version", "tool", "tool_version", "solver", "n_components", "random_seed"]

PCA_VIOLATIONS = """
WITH r AS (SELECT DISTINCT ON (result_id, matrix, row_no) * FROM pca_submission_rows),
m AS (SELECT result_id, matrix, count(*) AS n_rows, count(row_id) AS n_ids,
             min(len(vals)) AS lo, max(len(vals)) AS hi FROM r GROUP BY ALL),
t AS (
  SELECT s.*, e.n_rows AS e_rows, e.n_ids AS e_ids, e.lo AS e_lo, e.hi AS e_hi,
         l.n_rows AS l_rows, l.n_ids AS l_ids, l.lo AS l_lo, l.hi AS l_hi
  FROM pca_submissions s
  LEFT JOIN m e ON e.result_id = s.result_id AND e.matrix = 'embedding'
  LEFT JOIN m l ON l.result_id = s.result_id AND l.matrix = 'loadings'),
c AS (
  SELECT *, e_rows IS NOT NULL AND l_rows IS NOT NULL AND variance IS NOT NULL
            AND variance_ratio IS NOT NULL AND e_lo = e_hi AND l_lo = l_hi AS complete
  FROM t),
v AS (
""" + "\n  UNION ALL ".join(
    [f"  SELECT result_id, 'missing_attribute' AS rule, '{a}' AS subject FROM c WHERE {a} IS NULL"
     for a in _ATTRS]) + """
  UNION ALL SELECT result_id, 'bad_format_version', 'format_version' FROM c
    WHERE format_version IS NOT NULL AND format_version != '1'
  UNION ALL SELECT result_id, 'unknown_tool', 'tool' FROM c
    WHERE tool IS NOT NULL AND tool NOT IN ('cellkit', 'rowkit')
  UNION ALL SELECT result_id, 'bad_solver', 'solver' FROM c
    WHERE solver IS NOT NULL AND ((tool = 'cellkit' AND solver NOT IN ('arpack', 'randomized'))
                                  OR (tool = 'rowkit' AND solver != 'irlba'))
  UNION ALL SELECT result_id, 'missing_dataset', 'embedding' FROM c WHERE e_rows IS NULL
  UNION ALL SELECT result_id, 'missing_dataset', 'loadings' FROM c WHERE l_rows IS NULL
  UNION ALL SELECT result_id, 'missing_dataset', 'variance' FROM c WHERE variance IS NULL
  UNION ALL SELECT result_id, 'missing_dataset', 'variance_ratio' FROM c
    WHERE variance_ratio IS NULL
  UNION ALL SELECT result_id, 'ragged', 'embedding' FROM c WHERE e_lo != e_hi
  UNION ALL SELECT result_id, 'ragged', 'loadings' FROM c WHERE l_lo != l_hi
  UNION ALL SELECT result_id, 'shape_mismatch', 'loadings' FROM c WHERE complete AND l_hi != e_hi
  UNION ALL SELECT result_id, 'shape_mismatch', 'variance' FROM c
    WHERE complete AND len(variance) != e_hi
  UNION ALL SELECT result_id, 'shape_mismatch', 'variance_ratio' FROM c
    WHERE complete AND len(variance_ratio) != e_hi
  UNION ALL SELECT result_id, 'shape_mismatch', 'n_components' FROM c
    WHERE complete AND n_components IS NOT NULL AND n_components != e_hi
  UNION ALL SELECT result_id, 'shape_mismatch', 'cell_ids' FROM c
    WHERE complete AND e_ids != e_rows
  UNION ALL SELECT result_id, 'shape_mismatch', 'gene_ids' FROM c
    WHERE complete AND l_ids != l_rows
  UNION ALL SELECT result_id, 'out_of_range', 'variance_ratio' FROM c
    WHERE variance_ratio IS NOT NULL
      AND list_bool_or(list_transform(variance_ratio, lambda x: NOT isnan(x) AND (x < 0 OR x > 1)))
  UNION ALL SELECT result_id, 'sum_above_one', 'variance_ratio' FROM c
    WHERE variance_ratio IS NOT NULL AND NOT isnan(list_sum(variance_ratio))
      AND list_sum(variance_ratio) > 1 + 1e-6
  UNION ALL SELECT result_id, 'negative', 'variance' FROM c
    WHERE variance IS NOT NULL
      AND list_bool_or(list_transform(variance, lambda x: NOT isnan(x) AND x < 0))
  UNION ALL SELECT result_id, 'non_finite', 'variance' FROM c
    WHERE variance IS NOT NULL
      AND NOT list_bool_and(list_transform(variance, lambda x: x IS NOT NULL AND isfinite(x)))
  UNION ALL SELECT result_id, 'non_finite', 'variance_ratio' FROM c
    WHERE variance_ratio IS NOT NULL
      AND NOT list_bool_and(list_transform(variance_ratio, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT DISTINCT result_id, rule, subject FROM v
"""

PCA_SUMMARY = """
WITH r AS (SELECT DISTINCT ON (result_id, matrix, row_no) * FROM pca_submission_rows),
e AS (SELECT result_id, count(*) AS n, max(len(vals)) AS w FROM r WHERE matrix = 'embedding'
      GROUP BY 1),
l AS (SELECT result_id, count(*) AS n FROM r WHERE matrix = 'loadings' GROUP BY 1),
bad AS (SELECT DISTINCT result_id FROM (""" + PCA_VIOLATIONS + """) v)
SELECT s.result_id, coalesce(e.n, 0) AS n_cells, coalesce(l.n, 0) AS n_genes,
       CAST(e.w AS INTEGER) AS n_components, s.tool, s.format_version, s.solver,
       bad.result_id IS NULL AS valid
FROM pca_submissions s LEFT JOIN e USING (result_id) LEFT JOIN l USING (result_id)
LEFT JOIN bad USING (result_id)
"""

_MERGED_COUNTS_LAYER = f"SELECT * FROM ({MERGED_COUNTS}) m WHERE layer = 'counts'"

STREAM_CELL_TOTALS = f"""
SELECT cell_idx, sum(value) AS total_counts, count(*) AS n_genes
FROM ({_MERGED_COUNTS_LAYER}) c WHERE value > 0 GROUP BY 1
"""

STREAM_GENE_MOMENTS = f"""
SELECT gene_idx, count(*) AS n_cells, sum(value) AS sum_value, sum(value * value) AS sum_sq
FROM ({_MERGED_COUNTS_LAYER}) c WHERE value > 0 GROUP BY 1
"""

# Per UTC day of loading: each entry counts once, by the day's latest valid row.
DAILY_CHANGES = """
WITH tagged AS (
  SELECT u.*, CAST(u.loaded_at AS DATE) AS delivery_day,
         coalesce(u.value >= 0 AND u.cell_idx IN (SELECT cell_idx FROM cell_barcodes)
                  AND u.gene_idx IN (SELECT gene_idx FROM gene_annotations), false) AS ok
  FROM umi_counts u
), winners AS (
  SELECT delivery_day, cell_idx, gene_idx, layer, arg_max(value, (loaded_at, value)) AS value
  FROM tagged WHERE ok GROUP BY ALL
), seen AS (
  SELECT *, lag(value) OVER (PARTITION BY cell_idx, gene_idx, layer ORDER BY delivery_day) AS before FROM winners
), entries AS (
  SELECT delivery_day, count(*) FILTER (before IS NULL) AS n_new, count(*) FILTER (before != value) AS n_changed,
         count(*) FILTER (before = value) AS n_same,
         count(DISTINCT cell_idx) FILTER (before IS NULL OR before != value) AS n_cells
  FROM seen GROUP BY 1
)
SELECT delivery_day, count(*) AS n_rows, count(*) FILTER (NOT ok) AS n_rejected,
       coalesce(any_value(n_new), 0) AS n_new, coalesce(any_value(n_changed), 0) AS n_changed,
       coalesce(any_value(n_same), 0) AS n_same, coalesce(any_value(n_cells), 0) AS n_cells
FROM tagged LEFT JOIN entries USING (delivery_day) GROUP BY 1
"""

HOURLY_ARRIVALS = """
SELECT sample_id, date_trunc('hour', loaded_at) AS window_start, count(*) AS n_rows,
       count(DISTINCT cell_idx) AS n_cells, sum(value) AS value_sum
FROM umi_counts GROUP BY ALL
"""


def seurat_scores(n_top: int, where_kept: str, entries: str, genes: str) -> str:
    """Binned-dispersion statistics and the selection flag.

    ``entries`` is a query of (cell_idx, gene_idx, value) log-normalised
    values of the kept cells, ``where_kept`` a query of the kept cell keys
    and ``genes`` a query of (gene_idx, gene_id) for every gene.
    """
    return f"""
WITH kept AS ({where_kept}),
y AS ({entries}),
nn AS (SELECT count(*)::DOUBLE AS n FROM kept),
s AS (SELECT gene_idx, sum(exp(value) - 1) AS s1, sum((exp(value) - 1) ^ 2) AS s2
      FROM y GROUP BY 1),
m AS (
  SELECT g.gene_idx, g.gene_id, coalesce(s.s1, 0) / n AS mean,
         (coalesce(s.s2, 0) - n * (coalesce(s.s1, 0) / n) ^ 2) / (n - 1) AS var
  FROM ({genes}) g LEFT JOIN s USING (gene_idx), nn),
d AS (
  SELECT *, CASE WHEN mean = 0 THEN 1e-12 ELSE mean END AS mr FROM m),
e AS (
  SELECT *, CASE WHEN var > 0 THEN ln(var / mr) END AS dispersion, ln(1 + mr) AS lm FROM d),
bnd AS (SELECT min(lm) AS lo, max(lm) AS hi FROM e),
b AS (
  SELECT e.*, CASE WHEN hi > lo THEN greatest(1, least(20, CAST(ceil((lm - lo) / ((hi - lo) / 20))
                                                                  AS INTEGER)))
                   ELSE 1 END AS bin
  FROM e, bnd),
bs AS (SELECT bin, avg(dispersion) AS bm, stddev_samp(dispersion) AS bsd, count(*) AS bn
       FROM b WHERE dispersion IS NOT NULL GROUP BY 1),
sc AS (
  SELECT b.*, round(CASE WHEN dispersion IS NULL THEN NULL WHEN bn = 1 THEN 1.0
                         WHEN bsd = 0 THEN NULL ELSE (dispersion - bm) / bsd END, 9) AS score
  FROM b LEFT JOIN bs USING (bin)),
cut AS (SELECT min(score) AS c FROM (SELECT score FROM sc WHERE score IS NOT NULL
                                     ORDER BY score DESC LIMIT {n_top})),
fl AS (SELECT gene_idx FROM sc, cut WHERE score >= c ORDER BY gene_idx LIMIT {n_top})
SELECT gene_idx, gene_id, mean, var, dispersion, bin, score,
       gene_idx IN (SELECT gene_idx FROM fl) AS highly_variable
FROM sc
"""


GENE_DISPERSION_STATS = seurat_scores(
    2000, f"SELECT cell_idx FROM ({_kept('qc_pass')}) k",
    f"SELECT cell_idx, gene_idx, value FROM ({NORMALIZE_JOB}) nj",
    "SELECT gene_idx, gene_id FROM gene_annotations")

SEURAT_SELECTED = f"""
WITH st AS ({GENE_DISPERSION_STATS}), nj AS ({NORMALIZE_JOB})
SELECT cell_idx, gene_idx, value FROM nj
WHERE gene_idx IN (SELECT gene_idx FROM st WHERE highly_variable)
"""

PEARSON_SELECTED = f"""
WITH st AS ({PEARSON_RESIDUAL_VARIANCE}), nj AS ({NORMALIZE_JOB})
SELECT cell_idx, gene_idx, value FROM nj
WHERE gene_idx IN (SELECT gene_idx FROM st WHERE selected)
"""


def seurat_per_library(n_top: int = 200) -> str:
    """Binned-dispersion selection within each library's kept cells, dense over genes."""
    return f"""
WITH kept AS (SELECT k.cell_idx, b.sample_id FROM ({_kept('qc_pass')}) k
              JOIN cell_barcodes b USING (cell_idx)),
lib AS (SELECT sample_id, count(*)::DOUBLE AS n FROM kept GROUP BY 1 HAVING count(*) >= 2),
y AS (SELECT nj.gene_idx, nj.value, kept.sample_id FROM ({NORMALIZE_JOB}) nj
      JOIN kept USING (cell_idx)),
s AS (SELECT sample_id, gene_idx, sum(exp(value) - 1) AS s1, sum((exp(value) - 1) ^ 2) AS s2
      FROM y GROUP BY ALL),
m AS (
  SELECT l.sample_id, g.gene_idx, coalesce(s.s1, 0) / l.n AS mean,
         (coalesce(s.s2, 0) - l.n * (coalesce(s.s1, 0) / l.n) ^ 2) / (l.n - 1) AS var
  FROM lib l CROSS JOIN gene_annotations g
  LEFT JOIN s ON s.sample_id = l.sample_id AND s.gene_idx = g.gene_idx),
d AS (SELECT *, CASE WHEN mean = 0 THEN 1e-12 ELSE mean END AS mr FROM m),
e AS (SELECT *, CASE WHEN var > 0 THEN ln(var / mr) END AS dispersion, ln(1 + mr) AS lm FROM d),
bnd AS (SELECT sample_id, min(lm) AS lo, max(lm) AS hi FROM e GROUP BY 1),
b AS (
  SELECT e.*, CASE WHEN hi > lo THEN greatest(1, least(20, CAST(ceil((lm - lo) / ((hi - lo) / 20))
                                                                  AS INTEGER)))
                   ELSE 1 END AS bin
  FROM e JOIN bnd USING (sample_id)),
bs AS (SELECT sample_id, bin, avg(dispersion) AS bm, stddev_samp(dispersion) AS bsd,
              count(*) AS bn
       FROM b WHERE dispersion IS NOT NULL GROUP BY ALL),
sc AS (
  SELECT b.sample_id, b.gene_idx,
         round(CASE WHEN dispersion IS NULL THEN NULL WHEN bn = 1 THEN 1.0
                    WHEN bsd = 0 THEN NULL ELSE (dispersion - bm) / bsd END, 9) AS score
  FROM b LEFT JOIN bs USING (sample_id, bin)),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, gene_idx) AS rk
      FROM sc WHERE score IS NOT NULL),
cut AS (SELECT sample_id, min(score) AS c FROM r WHERE rk <= {n_top} GROUP BY 1),
fl AS (SELECT sc.sample_id, sc.gene_idx, sc.score,
              row_number() OVER (PARTITION BY sc.sample_id ORDER BY sc.gene_idx) AS pos
       FROM sc JOIN cut USING (sample_id) WHERE sc.score >= cut.c)
SELECT sample_id, gene_idx, score FROM fl WHERE pos <= {n_top}
"""


HVG_PER_LIBRARY = seurat_per_library()
