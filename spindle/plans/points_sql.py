"""Reference SQL (DuckDB dialect) for the point, seed, saved-centroid and k-means queries."""

# A decimal coordinate with optional exponent, white space around allowed.
_DECIMAL = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
# A coordinate naming a non-finite value.
_NONFINITE = r"(?i)\s*[+-]?(nan|inf|infinity)\s*"


def _checked(source: str, key: str, columns: str, where: str = "") -> str:
    """CTEs parsing ``x,y`` lines of ``source`` into ``checked`` (reason, x, y)."""
    return rf"""
src AS (
  SELECT DISTINCT ON ({key}) {columns} FROM {source}
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
          OR starts_with(regexp_extract(file_path, '[^/]*$'), '.')) {where}
),
trimmed AS (
  SELECT *, regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',+$', '') AS t FROM src
),
fields AS (SELECT *, string_split(t, ',') AS f FROM trimmed),
checked AS (
  SELECT *,
    CASE WHEN line IS NULL THEN 'null'
         WHEN t = '' THEN 'empty'
         WHEN len(f) <> 2 THEN 'arity'
         WHEN list_bool_or(list_transform(f, lambda v: regexp_full_match(v, '{_NONFINITE}')
              OR (regexp_full_match(v, '{_DECIMAL}')
                  AND NOT isfinite(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE))))) THEN 'nonfinite'
         WHEN NOT list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '{_DECIMAL}'))) THEN 'format'
    END AS reason,
    TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS DOUBLE) AS x,
    TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS y
  FROM fields
)"""


POINTS_CTE = _checked("point_lines", "point_id", "point_id, file_path, line_no, line, ingested_at") + """,
pts AS (SELECT point_id, ingested_at, x, y FROM checked WHERE reason IS NULL)"""

POINT_LINE_VALIDATION_SQL = "WITH " + POINTS_CTE + """
SELECT point_id, file_path, line_no, CASE WHEN reason IS NULL THEN [x, y] END AS point, reason FROM checked"""

POINT_SUMMARY_STATS_SQL = "WITH " + POINTS_CTE + """
SELECT 0 AS dim, count(*)::BIGINT AS n, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev FROM pts
UNION ALL
SELECT 1, count(*)::BIGINT, min(y), max(y), avg(y), stddev_samp(y) FROM pts"""

DISTINCT_POINT_COUNTS_SQL = "WITH " + POINTS_CTE + """
SELECT x + 0.0 AS x, y + 0.0 AS y, count(*)::BIGINT AS cnt FROM pts GROUP BY 1, 2 HAVING count(*) >= 2"""

POINT_GRID_COUNTS_SQL = "WITH " + POINTS_CTE + """
SELECT floor(x / 10)::BIGINT AS cell_x, floor(y / 10)::BIGINT AS cell_y, count(*)::BIGINT AS points FROM pts GROUP BY 1, 2"""

SEEDS_CTE = r"""
seed_kept AS (
  SELECT seed_set, line_no, line FROM seed_lines WHERE regexp_replace(line, '\s+', '', 'g') <> ''
),
seeds AS (
  SELECT seed_set,
         (row_number() OVER (PARTITION BY seed_set ORDER BY line_no) - 1)::INTEGER AS cluster_id,
         list_transform(string_split(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',+$', ''), ','),
                        lambda v: CAST(trim(v) AS DOUBLE)) AS centroid
  FROM seed_kept
)"""

SEED_CENTROIDS_SQL = "WITH " + SEEDS_CTE + """
SELECT seed_set, cluster_id, centroid FROM seeds"""

def _saved_lines(further: str = "") -> str:
    """CTE ``saved_parsed``: the non-blank lines of saved part files, with ``further`` conditions."""
    return r"""
part_lines AS (
  SELECT * FROM centroid_files
  WHERE contains(file_name, 'part') AND regexp_replace(line, '\s+', '', 'g') <> ''""" + further + r"""
),
saved AS (
  SELECT run_name, iteration, file_name, line_no, written_at, line,
         (row_number() OVER (PARTITION BY run_name, iteration ORDER BY file_name, line_no) - 1)::INTEGER AS cluster_id,
         string_split(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',+$', ''), ',') AS f
  FROM part_lines
),
saved_parsed AS (
  SELECT *,
    CASE WHEN len(f) = 2
          AND list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '""" + _DECIMAL + r"""')))
          AND list_bool_and(list_transform(f, lambda v: isfinite(TRY_CAST(trim(v) AS DOUBLE))))
         THEN list_transform(f, lambda v: CAST(trim(v) AS DOUBLE)) END AS centroid
  FROM saved
)"""


# A restart judges and loads passes without checksum files.
SAVED_LINES_CTE = _saved_lines(" AND NOT (starts_with(file_name, '.') AND ends_with(file_name, '.crc'))")

SAVED_CENTROID_TABLE_SQL = "WITH " + _saved_lines() + """
SELECT run_name, iteration, file_name, line_no, cluster_id, centroid FROM saved_parsed"""

STALE_PASS_REPORT_SQL = "WITH " + SAVED_LINES_CTE + """,
per_pass AS (
  SELECT run_name, iteration,
         count(centroid)::BIGINT AS centroids,
         (count(*) - count(centroid))::BIGINT AS bad_lines,
         min(written_at) AS first_written, max(written_at) AS last_written
  FROM saved_parsed GROUP BY 1, 2
)
SELECT p.*,
       coalesce((SELECT max(q.last_written) FROM per_pass q
                 WHERE q.run_name = p.run_name AND q.iteration < p.iteration) > p.first_written, false) AS stale,
       p.bad_lines = 0 AND NOT coalesce((SELECT max(q.last_written) FROM per_pass q
                 WHERE q.run_name = p.run_name AND q.iteration < p.iteration) > p.first_written, false) AS sound
FROM per_pass p"""


def _seed_centroids_of(seed_set: str) -> str:
    return f"(SELECT cluster_id, centroid[1] AS cx, centroid[2] AS cy FROM seeds WHERE seed_set = '{seed_set}')"


def _dist(a: str, b: str) -> str:
    return f"sqrt(({a}.x - {b}.cx) * ({a}.x - {b}.cx) + ({a}.y - {b}.cy) * ({a}.y - {b}.cy))"


def seed_distances_sql(seed_set: str = "six") -> str:
    return "WITH " + POINTS_CTE + "," + SEEDS_CTE + f""",
c AS {_seed_centroids_of(seed_set)}
SELECT p.point_id, c.cluster_id, {_dist('p', 'c')} AS distance FROM pts p, c"""


def nearest_sql(centroids_cte: str) -> str:
    """Assigns ``pts`` to the nearest row of ``centroids_cte`` (cluster_id, cx, cy)."""
    return f"""
SELECT point_id, cluster_id, distance FROM (
  SELECT p.point_id, c.cluster_id, {_dist('p', 'c')} AS distance,
         row_number() OVER (PARTITION BY p.point_id ORDER BY {_dist('p', 'c')}, c.cluster_id) AS r
  FROM pts p, {centroids_cte} c) WHERE r = 1"""


def kmeans_passes_sql(seed_set: str = "six", max_iter: int = 5) -> str:
    """CTEs c0..c{max_iter} (cluster_id, cx, cy, size, stable) of a k-means run, plus ``passes``
    holding the passes up to the first with every cluster stable."""
    return "WITH " + POINTS_CTE + ",\n" + SEEDS_CTE + ",\n" + _run_ctes("", _seed_centroids_of(seed_set), max_iter) + "\n"


def _run_ctes(tag: str, start_sql: str, max_iter: int = 5, pts: str = "pts") -> str:
    """CTEs of one k-means run over ``pts`` from the centroids of ``start_sql``; names carry ``tag``."""
    parts = [f"{tag}c0 AS (SELECT cluster_id, cx, cy, NULL::BIGINT AS size, false AS stable, NULL::DOUBLE AS sse FROM {start_sql})",
             f"{tag}k AS (SELECT count(*) AS k FROM {tag}c0)"]
    for i in range(1, max_iter + 1):
        parts.append(f"""{tag}a{i} AS (
  SELECT point_id, x, y, cluster_id FROM (
    SELECT p.point_id, p.x, p.y, c.cluster_id,
           row_number() OVER (PARTITION BY p.point_id ORDER BY {_dist('p', 'c')}, c.cluster_id) AS r
    FROM {pts} p, {tag}c{i - 1} c) WHERE r = 1)""")
        parts.append(f"""{tag}m{i} AS (SELECT cluster_id, avg(x) AS cx, avg(y) AS cy, count(*)::BIGINT AS size FROM {tag}a{i} GROUP BY cluster_id)""")
        parts.append(f"""{tag}c{i} AS (
  SELECT m.cluster_id, m.cx, m.cy, m.size,
         greatest(abs(m.cx - o.cx), abs(m.cy - o.cy)) <= 1e-11 AS stable,
         (SELECT sum((a.x - mm.cx) * (a.x - mm.cx) + (a.y - mm.cy) * (a.y - mm.cy))
            FROM {tag}a{i} a JOIN {tag}m{i} mm USING (cluster_id)) AS sse
  FROM {tag}m{i} m JOIN {tag}c{i - 1} o USING (cluster_id))""")
    union = " UNION ALL ".join(f"SELECT {i - 1} AS iteration, * FROM {tag}c{i}" for i in range(1, max_iter + 1))
    parts.append(f"{tag}all_passes AS ({union})")
    parts.append(f"""{tag}stops AS (
  SELECT min(iteration) AS last FROM (
    SELECT iteration, count(*) FILTER (WHERE stable) AS s FROM {tag}all_passes GROUP BY iteration)
  WHERE s = (SELECT k FROM {tag}k))""")
    parts.append(f"{tag}passes AS (SELECT * FROM {tag}all_passes WHERE iteration <= coalesce((SELECT last FROM {tag}stops), {max_iter - 1}))")
    parts.append(f"""{tag}final AS (SELECT cluster_id, cx, cy FROM {tag}passes WHERE iteration = (SELECT max(iteration) FROM {tag}passes))""")
    parts.append(f"""{tag}summary AS (
  SELECT (SELECT k FROM {tag}k)::INTEGER AS k, (SELECT count(*) FROM {tag}final)::INTEGER AS clusters,
         (SELECT count(DISTINCT iteration) FROM {tag}passes)::INTEGER AS passes,
         coalesce((SELECT last FROM {tag}stops) IS NOT NULL, false) AS converged,
         (SELECT sum(d) FROM (SELECT min(({_dist('p', 'f')}) * ({_dist('p', 'f')})) AS d
                              FROM {pts} p, {tag}final f GROUP BY p.point_id)) AS sse)""")
    return ",\n".join(parts)


def kmeans_history_sql(seed_set: str = "six") -> str:
    return kmeans_passes_sql(seed_set) + "SELECT iteration::INTEGER AS iteration, cluster_id, [cx, cy] AS centroid, size, stable FROM passes"


def kmeans_final_cte(seed_set: str = "six") -> str:
    return kmeans_passes_sql(seed_set) + """, final AS (SELECT cluster_id, cx, cy FROM passes WHERE iteration = (SELECT max(iteration) FROM passes))
"""


NEAREST_SEED_ASSIGNMENT_SQL = "WITH " + POINTS_CTE + "," + SEEDS_CTE + nearest_sql(_seed_centroids_of("six"))

POINT_SEED_DISTANCES_SQL = seed_distances_sql("six")

KMEANS_SINGLE_PASS_SQL = kmeans_passes_sql("six", 1) + "SELECT cluster_id, [cx, cy] AS centroid, size, stable FROM c1"

FIRST_PASS_CENTROID_SHIFT_SQL = kmeans_passes_sql("six", 1) + """
SELECT c1.cluster_id, greatest(abs(c1.cx - c0.cx), abs(c1.cy - c0.cy)) AS shift, c1.stable,
       (SELECT count(*) FILTER (WHERE stable) FROM c1)::BIGINT AS stable_clusters,
       (SELECT count(*) FILTER (WHERE stable) FROM c1) = (SELECT k FROM k) AS converged
FROM c1 JOIN c0 USING (cluster_id)"""

KMEANS_HISTORY_SQL = kmeans_history_sql("six")

KMEANS_CONVERGENCE_REPORT_SQL = kmeans_passes_sql("six") + """
SELECT iteration::INTEGER AS iteration, count(*)::BIGINT AS clusters, count(*) FILTER (WHERE stable)::BIGINT AS stable_clusters,
       count(*) FILTER (WHERE stable) = (SELECT k FROM k) AS converged
FROM passes GROUP BY iteration"""

KMEANS_SSE_PER_PASS_SQL = kmeans_passes_sql("six") + """
SELECT iteration::INTEGER AS iteration, count(*)::BIGINT AS clusters, max(sse) AS sse FROM passes GROUP BY iteration"""

_FINAL = "(SELECT cluster_id, cx, cy FROM passes WHERE iteration = (SELECT max(iteration) FROM passes))"

KMEANS_POINT_ASSIGNMENTS_SQL = kmeans_passes_sql("six") + nearest_sql(_FINAL)

KMEANS_CLUSTER_SUMMARY_SQL = kmeans_passes_sql("six") + f""", asg AS ({nearest_sql(_FINAL)})
SELECT f.cluster_id, [f.cx, f.cy] AS centroid, count(a.point_id)::BIGINT AS size,
       coalesce(sum(a.distance * a.distance), 0.0) AS sse, max(a.distance) AS max_distance
FROM {_FINAL} f LEFT JOIN asg a USING (cluster_id) GROUP BY f.cluster_id, f.cx, f.cy"""

KMEANS_OUTLIERS_SQL = kmeans_passes_sql("six") + f""", asg AS ({nearest_sql(_FINAL)}),
spread AS (SELECT cluster_id, sqrt(sum(distance * distance) / count(*)) AS rms FROM asg GROUP BY cluster_id)
SELECT a.point_id, a.cluster_id, a.distance, s.rms FROM asg a JOIN spread s USING (cluster_id) WHERE a.distance > 3 * s.rms"""

# By all pairs of points, so for small tables only.
KMEANS_SILHOUETTE_SQL = kmeans_passes_sql("six") + f""", asg AS ({nearest_sql(_FINAL)}),
placed AS (SELECT point_id, cluster_id, x, y FROM asg JOIN pts USING (point_id)),
sums AS (
  SELECT p.point_id, p.cluster_id AS own, q.cluster_id AS other, count(*) AS n,
         sum((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) AS total
  FROM placed p, placed q GROUP BY 1, 2, 3),
per_point AS (
  SELECT point_id, own, max(total / (n - 1)) FILTER (WHERE own = other AND n > 1) AS a, min(total / n) FILTER (WHERE own <> other) AS b
  FROM sums GROUP BY 1, 2)
SELECT own AS cluster_id, count(*)::BIGINT AS size,
       avg(CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM per_point GROUP BY own"""

KMEANS_PASS_DRIFT_SQL = kmeans_passes_sql("six") + """,
prev AS (SELECT 0 AS iteration, cluster_id, cx, cy FROM c0
         UNION ALL SELECT iteration + 1, cluster_id, cx, cy FROM passes)
SELECT p.iteration::INTEGER AS iteration, p.cluster_id, greatest(abs(p.cx - q.cx), abs(p.cy - q.cy)) AS shift, p.size
FROM passes p JOIN prev q ON q.iteration = p.iteration AND q.cluster_id = p.cluster_id"""


def best_seed_set_sql(seed_sets: list[str]) -> str:
    """Runs k-means from each named seed set and ranks the final squared errors."""
    runs = ",\n".join(_run_ctes(f"r{i}_", _seed_centroids_of(name)) for i, name in enumerate(seed_sets))
    rows = " UNION ALL ".join(f"SELECT '{name}' AS seed_set, * FROM r{i}_summary" for i, name in enumerate(seed_sets))
    return ("WITH " + POINTS_CTE + ",\n" + SEEDS_CTE + ",\n" + runs + f""",
rows AS (SELECT * FROM ({rows}) WHERE seed_set IN (SELECT seed_set FROM seeds))
SELECT seed_set, k, clusters, passes, converged, sse,
       row_number() OVER (ORDER BY sse, seed_set) = 1 AS best FROM rows""")


def k_sweep_sql(seed_set: str = "wide", max_k: int = 10) -> str:
    """Runs k-means from the first k seeds of a set for k = 1..max_k."""
    runs = ",\n".join(
        _run_ctes(f"k{k}_", f"(SELECT * FROM {_seed_centroids_of(seed_set)} WHERE cluster_id < {k})") for k in range(1, max_k + 1)
    )
    rows = " UNION ALL ".join(f"SELECT {k} AS k, clusters, passes, converged, sse FROM k{k}_summary" for k in range(1, max_k + 1))
    return "WITH " + POINTS_CTE + ",\n" + SEEDS_CTE + ",\n" + runs + f"\nSELECT * FROM ({rows}) WHERE k <= (SELECT count(*) FROM seeds WHERE seed_set = '{seed_set}')"


# The seed sets this reference SQL covers (SQL cannot unroll one run per set it finds).
SEED_SETS = ["pair", "six", "twin", "wide"]

KMEANS_BEST_SEED_SET_SQL = best_seed_set_sql(SEED_SETS)

KMEANS_K_SWEEP_SQL = k_sweep_sql("wide", 10)

SAVED_PASS_CENTROIDS_SQL = "WITH " + SAVED_LINES_CTE + """,
per_pass AS (SELECT run_name, iteration, count(*) - count(centroid) AS bad FROM saved_parsed GROUP BY 1, 2),
chosen AS (SELECT run_name, iteration FROM per_pass WHERE bad = 0 ORDER BY run_name, iteration DESC LIMIT 1)
SELECT cluster_id, centroid FROM saved_parsed JOIN chosen USING (run_name, iteration)"""


_CUTOFF = """(SELECT make_timestamp(min(epoch_us(ingested_at))
        + (max(epoch_us(ingested_at)) - min(epoch_us(ingested_at))) // 2) FROM point_lines)"""

KMEANS_PREDICT_NEW_POINTS_SQL = (
    "WITH " + POINTS_CTE + ",\n" + SEEDS_CTE + f""",
fit_pts AS (SELECT * FROM pts WHERE ingested_at <= {_CUTOFF}),
new_pts AS (SELECT * FROM pts WHERE ingested_at > {_CUTOFF}),
""" + _run_ctes("m_", _seed_centroids_of("six"), pts="fit_pts") + f"""
SELECT point_id, cluster_id, distance FROM (
  SELECT p.point_id, c.cluster_id, {_dist('p', 'c')} AS distance,
         row_number() OVER (PARTITION BY p.point_id ORDER BY {_dist('p', 'c')}, c.cluster_id) AS r
  FROM new_pts p, m_final c) WHERE r = 1"""
)


def kmeans_resume_sql(max_iter: int = 5) -> str:
    """Restart of the least run name whose pass 0 is sound, from its last pass m with
    passes 0..m sound, for passes m + 1 .. max_iter - 1 (none if pass m is already stable
    against pass m - 1 or is the last)."""
    steps = max_iter - 1
    report = STALE_PASS_REPORT_SQL.split("WITH ", 1)[1]
    runs = _run_ctes("z_", "(SELECT cluster_id, cx, cy FROM start_centroids)", steps)
    return (
        "WITH " + POINTS_CTE + ",\n" + report.replace("\nSELECT p.*,", ",\nreport AS (SELECT p.*,", 1) + """),
firsts AS (SELECT run_name, min(iteration) FILTER (WHERE NOT sound) AS first_bad,
                  bool_or(iteration = 0 AND sound) AS ok0 FROM report GROUP BY run_name),
chosen AS (SELECT run_name FROM firsts WHERE ok0 ORDER BY run_name LIMIT 1),
start AS (
  SELECT f.run_name, coalesce(f.first_bad, (SELECT max(iteration) + 1 FROM report r WHERE r.run_name = f.run_name)) - 1 AS m
  FROM firsts f JOIN chosen USING (run_name)),
pass_lines AS (
  SELECT s.iteration, s.cluster_id, s.centroid[1] AS cx, s.centroid[2] AS cy
  FROM saved_parsed s JOIN start t ON s.run_name = t.run_name),
start_centroids AS (SELECT cluster_id, cx, cy FROM pass_lines WHERE iteration = (SELECT m FROM start)),
already AS (
  SELECT (SELECT m FROM start) >= 1 AND count(*) = (SELECT count(*) FROM start_centroids) AS done
  FROM start_centroids a JOIN pass_lines b ON b.iteration = (SELECT m FROM start) - 1 AND a.cluster_id = b.cluster_id
  WHERE greatest(abs(a.cx - b.cx), abs(a.cy - b.cy)) <= 1e-11),
""" + runs + f"""
SELECT (iteration + (SELECT m FROM start) + 1)::INTEGER AS iteration, cluster_id, [cx, cy] AS centroid, size, stable
FROM z_passes
WHERE iteration + (SELECT m FROM start) + 1 <= {steps} AND NOT (SELECT done FROM already)"""
    )

KMEANS_RESUME_SQL = kmeans_resume_sql()
