"""Reference SQL (DuckDB dialect) for the arrival reports."""

INGEST_VOLUME_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(DISTINCT line_id)::BIGINT AS distinct_lines,
       (count(*) - count(DISTINCT line_id))::BIGINT AS redelivered,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(written_at) > 86400000000)::BIGINT AS late_rows,
       count(DISTINCT file_path)::BIGINT AS files
FROM doc_lines GROUP BY 1"""

LATE_FILE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (line_id) * FROM doc_lines),
v AS (SELECT file_path, written_at, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
             count(*)::BIGINT AS lines,
             (epoch_us(min(ingested_at)) - epoch_us(written_at)) / 3600000000.0 AS lag_hours
      FROM d GROUP BY file_path, written_at)
SELECT * FROM v WHERE lag_hours > 24"""

FILE_VERSION_DIFF_SQL = """
WITH d AS (SELECT DISTINCT ON (line_id) * FROM doc_lines),
v AS (SELECT file_path, written_at, row_number() OVER (PARTITION BY file_path ORDER BY written_at DESC) AS r
      FROM (SELECT DISTINCT file_path, written_at FROM d)),
p AS (SELECT file_path, max(written_at) FILTER (WHERE r = 1) AS latest_written,
             max(written_at) FILTER (WHERE r = 2) AS previous_written
      FROM v GROUP BY file_path HAVING count(*) >= 2),
t AS (SELECT p.file_path, coalesce(d.line, '') AS text,
             count(*) FILTER (WHERE d.written_at = p.latest_written) AS a,
             count(*) FILTER (WHERE d.written_at = p.previous_written) AS b
      FROM d JOIN p USING (file_path) GROUP BY 1, 2)
SELECT p.file_path, p.latest_written, p.previous_written,
       sum(greatest(a - b, 0))::BIGINT AS lines_added, sum(greatest(b - a, 0))::BIGINT AS lines_removed
FROM p JOIN t USING (file_path) GROUP BY 1, 2, 3"""

SKIPPED_FILE_REPORT_SQL = """
WITH h AS (
  SELECT 'doc_lines' AS source, file_path, line_id AS id FROM doc_lines
  UNION ALL SELECT 'number_lines', file_path, rec_id FROM number_lines
  UNION ALL SELECT 'point_lines', file_path, point_id FROM point_lines)
SELECT source, file_path, count(DISTINCT id)::BIGINT AS lines FROM h
WHERE starts_with(regexp_extract(file_path, '[^/]*$'), '_') OR starts_with(regexp_extract(file_path, '[^/]*$'), '.')
GROUP BY 1, 2"""
