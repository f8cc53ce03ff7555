"""Reference SQL (DuckDB dialect) for the corpus queries, over views named after the
raw tables.  Tests run these against the same Parquet files and compare results
with the Spark plans."""

# The corpus: each line_id once, hidden files skipped, latest version of each file.
CORPUS_CTE = r"""
kept AS (
  SELECT * FROM doc_lines
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
          OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))
),
latest AS (SELECT file_path, max(written_at) AS written_at FROM kept GROUP BY file_path),
corpus AS (
  SELECT DISTINCT ON (k.line_id) k.line_id, k.file_path, k.line_no,
         coalesce(k.line, '') AS line, k.written_at, k.ingested_at,
         regexp_extract(k.file_path, '[^/]*$') AS doc
  FROM kept k JOIN latest l ON k.file_path = l.file_path AND k.written_at = l.written_at
),
tokens AS (
  SELECT file_path, doc, line_no, written_at,
         unnest(regexp_extract_all(line, '[a-zA-Z0-9-]+')) AS word
  FROM corpus
)
"""

CORPUS_LINES_SQL = "WITH " + CORPUS_CTE + """
SELECT file_path, line_no, line, written_at FROM corpus"""

BASE_NAME_CORPUS_SQL = "WITH " + CORPUS_CTE + """
SELECT doc, file_path, line_no, line FROM corpus"""

TOKEN_OCCURRENCES_SQL = "WITH " + CORPUS_CTE + """
SELECT file_path, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT file_path, line_no, regexp_extract_all(line, '[a-zA-Z0-9-]+') AS w FROM corpus)"""

WORD_COUNTS_SQL = "WITH " + CORPUS_CTE + """
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"""

TERM_FREQUENCIES_SQL = "WITH " + CORPUS_CTE + """
SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc"""

TERM_FREQUENCIES_BY_PATH_SQL = "WITH " + CORPUS_CTE + """
SELECT word, file_path, count(*)::BIGINT AS tf FROM tokens GROUP BY word, file_path"""

POSTINGS_TEXT_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc)
SELECT word, string_agg('(' || doc || ',' || tf || '),', '' ORDER BY doc) AS postings_text
FROM tf GROUP BY word"""

SORTED_WORD_COUNTS_SQL = "WITH " + CORPUS_CTE + """,
wc AS (SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word)
SELECT row_number() OVER (ORDER BY word)::BIGINT AS position, word, cnt FROM wc"""

DOCUMENT_FREQUENCY_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc)
SELECT word, count(*)::BIGINT AS df, sum(tf)::BIGINT AS cnt FROM tf GROUP BY word"""

TF_IDF_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc),
dfs AS (SELECT word, count(*)::BIGINT AS df FROM tf GROUP BY word),
d AS (SELECT count(DISTINCT doc) AS n FROM corpus)
SELECT tf.word, tf.doc, tf.tf, dfs.df, tf.tf * ln(d.n::DOUBLE / dfs.df) AS tfidf
FROM tf JOIN dfs USING (word), d"""

WORD_COUNTS_BY_DIRECTORY_SQL = "WITH " + CORPUS_CTE + """
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS directory, word, count(*)::BIGINT AS cnt
FROM tokens GROUP BY 1, 2"""

WORD_FIRST_SEEN_SQL = "WITH " + CORPUS_CTE + """
SELECT word, min(written_at) AS first_written,
       arg_min(file_path, (epoch_us(written_at), file_path)) AS first_file,
       count(DISTINCT file_path)::BIGINT AS files
FROM tokens GROUP BY word"""

NEW_WORDS_PER_DAY_SQL = "WITH " + CORPUS_CTE + """,
firsts AS (SELECT word, min(written_at) AS fw FROM tokens GROUP BY word),
per_day AS (SELECT CAST(timezone('UTC', fw) AS DATE) AS day, count(*)::BIGINT AS new_words
            FROM firsts GROUP BY 1)
SELECT day, new_words, sum(new_words) OVER (ORDER BY day)::BIGINT AS vocabulary FROM per_day"""

TOP_WORDS_PER_DOCUMENT_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc),
r AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY tf DESC, word)::INTEGER AS rank, word, tf FROM tf)
SELECT * FROM r WHERE rank <= 10"""

TOP_WORDS_GLOBAL_SQL = "WITH " + CORPUS_CTE + """,
wc AS (SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, word)::INTEGER AS rank, word, cnt FROM wc)
SELECT * FROM r WHERE rank <= 100"""

WORD_RANK_BY_COUNT_SQL = "WITH " + CORPUS_CTE + """,
wc AS (SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word)
SELECT row_number() OVER w::BIGINT AS position, word, cnt,
       sum(cnt) OVER w / (SELECT sum(cnt) FROM wc) AS cum_share
FROM wc WINDOW w AS (ORDER BY cnt DESC, word ROWS UNBOUNDED PRECEDING)"""

WORD_LENGTH_HISTOGRAM_SQL = "WITH " + CORPUS_CTE + """,
wc AS (SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word)
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS distinct_words, sum(cnt)::BIGINT AS occurrences
FROM wc GROUP BY 1"""

BIGRAM_COUNTS_SQL = "WITH " + CORPUS_CTE + """,
w AS (SELECT regexp_extract_all(line, '[a-zA-Z0-9-]+') AS w FROM corpus),
p AS (SELECT w, unnest(range(1, len(w))) AS i FROM w WHERE len(w) >= 2)
SELECT w[i] AS first, w[i + 1] AS second, count(*)::BIGINT AS cnt FROM p GROUP BY 1, 2"""

LINE_COOCCURRENCE_SQL = "WITH " + CORPUS_CTE + """,
lw AS (SELECT DISTINCT line_id, unnest(regexp_extract_all(line, '[a-zA-Z0-9-]+')) AS word FROM corpus)
SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS lines
FROM lw a JOIN lw b ON a.line_id = b.line_id AND a.word < b.word
GROUP BY 1, 2"""

PER_FILE_LINE_STATS_SQL = "WITH " + CORPUS_CTE + """
SELECT file_path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '\\s*'))::BIGINT AS blank_lines,
       sum(len(regexp_extract_all(line, '[a-zA-Z0-9-]+')))::BIGINT AS words,
       max(length(line))::INTEGER AS max_chars
FROM corpus GROUP BY file_path"""

DUPLICATE_LINES_SQL = "WITH " + CORPUS_CTE + """,
t AS (SELECT file_path, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS text FROM corpus)
SELECT text, count(DISTINCT file_path)::BIGINT AS files, count(*)::BIGINT AS occurrences
FROM t WHERE text <> '' GROUP BY text HAVING count(DISTINCT file_path) >= 2"""

BASE_NAME_COLLISIONS_SQL = "WITH " + CORPUS_CTE + """
SELECT doc AS base_name, count(DISTINCT file_path)::BIGINT AS paths, count(*)::BIGINT AS lines
FROM corpus GROUP BY doc HAVING count(DISTINCT file_path) >= 2"""

NON_ASCII_LINE_REPORT_SQL = "WITH " + CORPUS_CTE + """,
n AS (SELECT file_path, length(regexp_replace(line, '[\\x00-\\x7F]', '', 'g')) AS n FROM corpus)
SELECT file_path, count(*)::BIGINT AS lines, sum(n)::BIGINT AS chars FROM n WHERE n > 0 GROUP BY file_path"""

CORPUS_FILE_SIZES_SQL = "WITH " + CORPUS_CTE + """
SELECT file_path, count(*)::BIGINT AS lines, sum(length(line))::BIGINT AS chars FROM corpus GROUP BY file_path"""


def corpus_as_of_cte(at_sql: str) -> str:
    """The corpus CTE restricted to rows ingested at or before the SQL instant ``at_sql``."""
    return CORPUS_CTE.replace(
        "SELECT * FROM doc_lines\n  WHERE",
        f"SELECT * FROM doc_lines\n  WHERE ingested_at <= ({at_sql}) AND",
    )


def ingestion_point_sql(table: str, fraction_num: int, fraction_den: int) -> str:
    """SQL for the instant a given fraction through a table's ingestion range."""
    return (
        f"SELECT make_timestamptz(min(epoch_us(ingested_at)) + "
        f"((max(epoch_us(ingested_at)) - min(epoch_us(ingested_at))) * {fraction_num}) // {fraction_den}) "
        f"FROM {table}"
    )


WORD_COUNT_AS_OF_SQL = "WITH " + corpus_as_of_cte(ingestion_point_sql("doc_lines", 1, 2)) + """
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"""

WORD_COUNT_MERGED_SQL = "WITH " + corpus_as_of_cte(ingestion_point_sql("doc_lines", 3, 4)) + """
SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word"""

INDEX_UPSERTED_SQL = "WITH " + corpus_as_of_cte(ingestion_point_sql("doc_lines", 3, 4)) + """
SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc"""

INVERTED_INDEX_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc)
SELECT word, list({'doc': doc, 'tf': tf} ORDER BY doc) AS postings FROM tf GROUP BY word"""

DOCUMENT_COSINE_SIMILARITY_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc),
n AS (SELECT doc, sqrt(sum(tf * tf)) AS norm FROM tf GROUP BY doc),
d AS (SELECT a.doc AS doc_a, b.doc AS doc_b, sum(a.tf * b.tf) AS dot
      FROM tf a JOIN tf b ON a.word = b.word AND a.doc < b.doc GROUP BY 1, 2)
SELECT doc_a, doc_b, dot / (na.norm * nb.norm) AS cosine
FROM d JOIN n na ON na.doc = doc_a JOIN n nb ON nb.doc = doc_b
WHERE dot / (na.norm * nb.norm) >= 0.8"""

NEAR_DUPLICATE_JACCARD_SQL = "WITH " + CORPUS_CTE + """,
dw AS (SELECT DISTINCT doc, word FROM tokens),
n AS (SELECT doc, count(*) AS n FROM dw GROUP BY doc),
s AS (SELECT a.doc AS doc_a, b.doc AS doc_b, count(*) AS shared
      FROM dw a JOIN dw b ON a.word = b.word AND a.doc < b.doc GROUP BY 1, 2)
SELECT doc_a, doc_b, shared / (na.n + nb.n - shared) AS est_jaccard
FROM s JOIN n na ON na.doc = doc_a JOIN n nb ON nb.doc = doc_b
WHERE shared / (na.n + nb.n - shared) >= 0.8"""

DOCS_WITH_ALL_TERMS_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc),
terms AS (SELECT word FROM (SELECT word, count(*) AS df FROM tf GROUP BY word) ORDER BY df DESC, word LIMIT 2)
SELECT doc, sum(tf)::BIGINT AS hits FROM tf JOIN terms USING (word)
GROUP BY doc HAVING count(*) = (SELECT count(*) FROM terms)"""

RANKED_TERM_SEARCH_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc),
dfs AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
terms AS (SELECT word, df FROM dfs ORDER BY df DESC, word LIMIT 3),
d AS (SELECT count(DISTINCT doc) AS n FROM corpus),
s AS (SELECT doc, sum(tf * ln(d.n::DOUBLE / terms.df)) AS score FROM tf JOIN terms USING (word), d GROUP BY doc),
r AS (SELECT row_number() OVER (ORDER BY score DESC, doc)::INTEGER AS rank, doc, score FROM s)
SELECT * FROM r WHERE rank <= 10"""

HOURLY_WORD_COUNTS_SQL = "WITH " + CORPUS_CTE + """
SELECT time_bucket(INTERVAL 1 hour, written_at) AS window_start, word, count(*)::BIGINT AS cnt
FROM tokens GROUP BY 1, 2"""

POSTINGS_LENGTH_HISTOGRAM_SQL = "WITH " + CORPUS_CTE + """,
dfs AS (SELECT word, count(DISTINCT doc) AS df FROM tokens GROUP BY word)
SELECT df::BIGINT AS df, count(*)::BIGINT AS words FROM dfs GROUP BY df"""


def _llr(both: str, row: str, column: str, total: str) -> str:
    """Log-likelihood ratio of a two-by-two table from one cell, two marginals and the total."""
    cells = [
        (f"{both}", f"{row}", f"{column}"),
        (f"({row} - {both})", f"{row}", f"({total} - {column})"),
        (f"({column} - {both})", f"({total} - {row})", f"{column}"),
        (f"({total} - {row} - {column} + {both})", f"({total} - {row})", f"({total} - {column})"),
    ]
    terms = [f"CASE WHEN {o} > 0 THEN {o} * ln({o}::DOUBLE * {total} / ({a}::DOUBLE * {b})) ELSE 0 END" for o, a, b in cells]
    return "2 * (" + " + ".join(terms) + ")"


COLLOCATIONS_SQL = "WITH " + CORPUS_CTE + f""",
seq AS (SELECT regexp_extract_all(line, '[a-zA-Z0-9-]+') AS w FROM corpus),
pairs AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM seq WHERE len(w) >= 2),
counts AS (SELECT first, second, count(*)::BIGINT AS cnt FROM pairs GROUP BY 1, 2),
sums AS (SELECT *, sum(cnt) OVER (PARTITION BY first) AS r, sum(cnt) OVER (PARTITION BY second) AS c, sum(cnt) OVER () AS n FROM counts),
scored AS (SELECT first, second, cnt, {_llr('cnt', 'r', 'c', 'n')} AS score FROM sums WHERE cnt > r::DOUBLE * c / n)
SELECT * FROM scored WHERE score >= 10.83"""

TRENDING_WORDS_SQL = "WITH " + CORPUS_CTE + f""",
weekly AS (SELECT date_trunc('week', written_at)::DATE AS week, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1, 2),
weeks AS (SELECT week, sum(cnt) AS now, sum(sum(cnt)) OVER (ORDER BY week) AS n FROM weekly GROUP BY week),
sums AS (
  SELECT w.week, w.word, w.cnt, weeks.now, weeks.n, sum(w.cnt) OVER (PARTITION BY w.word ORDER BY w.week) AS r
  FROM weekly w JOIN weeks USING (week)),
scored AS (SELECT week, word, cnt, (r - cnt)::BIGINT AS cnt_before, {_llr('cnt', 'r', 'now', 'n')} AS score FROM sums WHERE cnt > r::DOUBLE * now / n)
SELECT * FROM scored WHERE score >= 10.83"""

POSTINGS_PAGES_SQL = "WITH " + CORPUS_CTE + """,
tf AS (SELECT word, doc, count(*)::BIGINT AS tf FROM tokens GROUP BY word, doc),
numbered AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc) AS position FROM tf)
SELECT word, ((position - 1) // 20 + 1)::INTEGER AS page, list(struct_pack(doc := doc, tf := tf) ORDER BY doc) AS postings
FROM numbered GROUP BY 1, 2"""

INDEX_SIZE_PER_MONTH_SQL = r"""
WITH months AS (SELECT DISTINCT date_trunc('month', ingested_at)::DATE AS month FROM doc_lines),
kept AS (
  SELECT m.month, d.* FROM months m LEFT JOIN doc_lines d
  ON d.ingested_at < m.month + INTERVAL 1 MONTH AND NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')),
latest AS (SELECT month, file_path, max(written_at) AS written_at FROM kept GROUP BY 1, 2),
corpus AS (
  SELECT DISTINCT ON (k.month, line_id) k.month, regexp_extract(k.file_path, '[^/]*$') AS doc, line
  FROM kept k JOIN latest l ON k.month = l.month AND k.file_path = l.file_path AND k.written_at = l.written_at),
tokens AS (SELECT month, doc, unnest(regexp_extract_all(line, '[a-zA-Z0-9-]+')) AS word FROM corpus)
SELECT month, count(DISTINCT word)::BIGINT AS words, count(DISTINCT doc)::BIGINT AS documents,
       count(DISTINCT (word, doc))::BIGINT AS postings, count(word)::BIGINT AS occurrences
FROM months LEFT JOIN tokens USING (month) GROUP BY month"""

POSITIONAL_INDEX_SQL = "WITH " + CORPUS_CTE + """,
seq AS (
  SELECT file_path, line_no, line_id, unnest(regexp_extract_all(line, '[a-zA-Z0-9-]+')) AS word,
         generate_subscripts(regexp_extract_all(line, '[a-zA-Z0-9-]+'), 1) AS nth
  FROM corpus
),
numbered AS (SELECT word, file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no, line_id, nth) AS position FROM seq)
SELECT word, file_path, count(*)::BIGINT AS tf, list(position ORDER BY position) AS positions FROM numbered GROUP BY ALL"""

SPELLING_SUGGESTIONS_SQL = "WITH " + CORPUS_CTE + """,
vocabulary AS (SELECT lower(word) AS word, count(*)::BIGINT AS cnt FROM tokens WHERE NOT regexp_matches(word, '[0-9]') GROUP BY 1),
near AS (
  SELECT a.word, a.cnt, b.word AS suggestion, b.cnt AS suggestion_cnt,
         row_number() OVER (PARTITION BY a.word ORDER BY b.cnt DESC, b.word) AS choice
  FROM vocabulary a JOIN vocabulary b ON b.cnt >= 10 * a.cnt AND abs(len(a.word) - len(b.word)) <= 1
  WHERE len(a.word) >= 4 AND damerau_levenshtein(a.word, b.word) = 1
)
SELECT word, cnt, suggestion, suggestion_cnt FROM near WHERE choice = 1"""
