"""Reference SQL (DuckDB dialect) for the integer queries."""

# Each rec_id once, hidden files skipped, with the value or rejection reason of every line.
INTEGER_LINES_CTE = r"""
lines AS (
  SELECT DISTINCT ON (rec_id) rec_id, file_path, line_no, line, ingested_at FROM number_lines
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
          OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))
),
checked AS (
  SELECT *,
    CASE WHEN line IS NULL THEN 'null'
         WHEN line = '' THEN 'empty'
         WHEN NOT regexp_full_match(line, '[+-]?[0-9]+') THEN 'format'
         WHEN TRY_CAST(line AS INTEGER) IS NULL THEN 'range'
    END AS reason
  FROM lines
),
valid AS (SELECT rec_id, file_path, line_no, ingested_at, CAST(line AS INTEGER) AS value FROM checked WHERE reason IS NULL)
"""

INTEGER_LINE_VALIDATION_SQL = "WITH " + INTEGER_LINES_CTE + """
SELECT rec_id, file_path, line_no, CASE WHEN reason IS NULL THEN TRY_CAST(line AS INTEGER) END AS value, reason
FROM checked"""

INTEGER_REJECT_SUMMARY_SQL = "WITH " + INTEGER_LINES_CTE + """
SELECT file_path, reason, count(*)::BIGINT AS lines FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2"""

INTEGER_VALUE_COUNTS_SQL = "WITH " + INTEGER_LINES_CTE + """
SELECT value, count(*)::BIGINT AS cnt FROM valid GROUP BY value"""

NUMBERED_SORT_SQL = "WITH " + INTEGER_LINES_CTE + """
SELECT row_number() OVER (ORDER BY value)::BIGINT AS position, value FROM valid"""

VALUE_POSITION_RUNS_SQL = "WITH " + INTEGER_LINES_CTE + """,
c AS (SELECT value, count(*) AS cnt FROM valid GROUP BY value),
e AS (SELECT value, cnt, sum(cnt) OVER (ORDER BY value) AS last FROM c)
SELECT value, (last - cnt + 1)::BIGINT AS first_position, last::BIGINT AS last_position FROM e"""

INTEGER_QUANTILES_EXACT_SQL = "WITH " + INTEGER_LINES_CTE + """,
s AS (SELECT row_number() OVER (ORDER BY value) AS position, value FROM valid),
n AS (SELECT count(*) AS n FROM valid),
q AS (SELECT unnest([0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]::DOUBLE[]) AS q)
SELECT q.q, greatest(1, ceil(q.q * n.n))::BIGINT AS position, s.value
FROM q, n JOIN s ON true WHERE s.position = greatest(1, ceil(q.q * n.n)) AND n.n > 0"""

TOP_VALUES_SQL = "WITH " + INTEGER_LINES_CTE + """,
r AS (SELECT row_number() OVER (ORDER BY value DESC)::INTEGER AS rank, value FROM valid)
SELECT rank, value FROM r WHERE rank <= 100"""

PER_FILE_NUMBERED_SORT_SQL = "WITH " + INTEGER_LINES_CTE + """
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY value)::BIGINT AS position, value FROM valid"""

NUMBERED_SORT_APPENDED_SQL = "WITH " + INTEGER_LINES_CTE + """
SELECT row_number() OVER (ORDER BY value)::BIGINT AS position, value FROM valid
WHERE ingested_at <= (SELECT make_timestamp(min(epoch_us(ingested_at))
        + ((max(epoch_us(ingested_at)) - min(epoch_us(ingested_at))) * 3) // 4) FROM number_lines)"""

INTEGER_FILE_SUMMARY_SQL = "WITH " + INTEGER_LINES_CTE + """
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       min(TRY_CAST(line AS INTEGER)) FILTER (WHERE reason IS NULL) AS min_value,
       max(TRY_CAST(line AS INTEGER)) FILTER (WHERE reason IS NULL) AS max_value,
       count(DISTINCT TRY_CAST(line AS INTEGER)) FILTER (WHERE reason IS NULL)::BIGINT AS distinct_values
FROM checked GROUP BY file_path"""
