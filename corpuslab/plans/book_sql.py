"""Reference SQL (DuckDB dialect) stating what the book queries return.

Each constant is a complete query over views named after the input tables
(``works``, ``book_lines``, ``stop_words``). The test suite runs them in an
embedded DuckDB and compares with the Spark results. They restate the
definitions plainly (windows over whole works, global ranks) and are meant
for small test inputs, not for production use.
"""

from corpuslab.functions.text import TOKEN_PATTERN_RE2

_PATTERN = TOKEN_PATTERN_RE2.replace("'", "''")

# Current lines, boilerplate cut, tokens, kept tokens, counts and tf-idf.
BOOK_BASE_SQL = f"""
WITH latest AS (
  SELECT work_id, line_no, text, fetched_at, versions FROM (
    SELECT work_id, line_no, text, fetched_at,
      row_number() OVER (PARTITION BY work_id, line_no
                         ORDER BY fetched_at DESC, text DESC NULLS LAST) AS rn,
      count(DISTINCT {{'t': text, 'f': fetched_at}}) OVER (PARTITION BY work_id, line_no) AS versions
    FROM book_lines) WHERE rn = 1
),
clean AS (
  SELECT work_id, line_no, regexp_replace(text, '\\r$', '') AS text FROM latest
),
marks AS (
  SELECT work_id, line_no,
    starts_with(translate(ltrim(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '*** start of') AS is_start,
    starts_with(translate(ltrim(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '*** end of') AS is_end
  FROM clean
),
starts AS (
  SELECT work_id, min(line_no) FILTER (WHERE is_start) AS s FROM marks GROUP BY work_id
),
bounds AS (
  SELECT m.work_id, any_value(st.s) AS s,
    min(m.line_no) FILTER (WHERE m.is_end AND (st.s IS NULL OR m.line_no > st.s)) AS e
  FROM marks m JOIN starts st USING (work_id) GROUP BY m.work_id
),
body AS (
  SELECT c.work_id, c.line_no, c.text FROM clean c JOIN bounds b USING (work_id)
  WHERE (b.s IS NULL OR c.line_no > b.s) AND (b.e IS NULL OR c.line_no < b.e) AND c.text IS NOT NULL
),
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
tokens AS (
  SELECT work_id, line_no, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS word FROM (
    SELECT work_id, line_no, regexp_extract_all(lower(text), '{_PATTERN}') AS t FROM body)
),
kept AS (SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop)),
counts AS (SELECT work_id, word, count(*) AS n FROM kept GROUP BY work_id, word),
totals AS (SELECT work_id, sum(n)::BIGINT AS total FROM counts GROUP BY work_id),
dfreq AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
ndocs AS (SELECT count(*) AS nd FROM totals),
tf AS (SELECT c.work_id, c.word, c.n, t.total, c.n / t.total AS tf FROM counts c JOIN totals t USING (work_id)),
tfidf AS (
  SELECT tf.work_id, tf.word, tf.n, tf.tf, ln(nd / d.df) AS idf, tf.tf * ln(nd / d.df) AS tf_idf
  FROM tf JOIN dfreq d USING (word) CROSS JOIN ndocs
),
authors AS (SELECT work_id, author_id FROM works WHERE author_id IS NOT NULL)
"""

STOP_LEXICON_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

EXTEND_STOP_LEXICON_SQL = (
    "SELECT DISTINCT word FROM (SELECT word FROM stop_words WHERE word IS NOT NULL "
    "UNION ALL SELECT 'it''s' AS word)"
)

CATALOG_LOOKUP_SQL = """
SELECT work_id, title, author, author_id, language, has_text FROM works
WHERE author = (SELECT max(author) FROM works WHERE work_id = 100)
"""

CATALOG_HEAD_SQL = """
SELECT work_id, title, author, row_number() OVER (ORDER BY work_id)::INTEGER AS position FROM (
  SELECT work_id, title, author FROM works
  WHERE author = (SELECT max(author) FROM works WHERE work_id = 100)
  ORDER BY work_id LIMIT 30)
"""

LABEL_DOCUMENTS_SQL = """
SELECT i.work_id, coalesce(w.title, 'other') AS label
FROM (SELECT DISTINCT work_id FROM book_lines) i LEFT JOIN works w USING (work_id)
"""

BOOK_LINES_LATEST_SQL = BOOK_BASE_SQL + "SELECT work_id, line_no, text, fetched_at, versions::BIGINT AS versions FROM latest"

READ_TEXT_CORPUS_SQL = BOOK_BASE_SQL + "SELECT work_id, line_no, text FROM body"

STRIP_BOILERPLATE_SQL = BOOK_BASE_SQL + """
SELECT c.work_id, any_value(b.s) AS start_line, any_value(b.e) AS end_line,
  count(*) FILTER (WHERE (b.s IS NULL OR c.line_no > b.s) AND (b.e IS NULL OR c.line_no < b.e)
                   AND c.text IS NOT NULL) AS kept_lines,
  count(*) FILTER (WHERE NOT ((b.s IS NULL OR c.line_no > b.s) AND (b.e IS NULL OR c.line_no < b.e)
                   AND c.text IS NOT NULL)) AS dropped_lines
FROM clean c JOIN bounds b USING (work_id) GROUP BY c.work_id
"""

TOKENIZE_WORDS_SQL = BOOK_BASE_SQL + "SELECT work_id, line_no, pos, word FROM tokens"

REMOVE_STOP_WORDS_SQL = BOOK_BASE_SQL + "SELECT work_id, line_no, pos, word FROM kept"

TOKENIZE_NGRAMS_SQL = BOOK_BASE_SQL + """
SELECT a.work_id, a.line_no, a.pos, a.word AS word1, b.word AS word2
FROM tokens a JOIN tokens b ON a.work_id = b.work_id AND a.line_no = b.line_no AND b.pos = a.pos + 1
"""

NGRAMS_AFTER_STOP_SQL = BOOK_BASE_SQL + """
SELECT work_id, line_no, pos, word1, word2 FROM (
  SELECT work_id, line_no, pos, word AS word1,
    lead(word) OVER (PARTITION BY work_id ORDER BY line_no, pos) AS word2 FROM kept)
WHERE word2 IS NOT NULL
"""

WORD_COUNTS_SQL = BOOK_BASE_SQL + "SELECT word, count(*) AS n FROM kept GROUP BY word"

WORD_COUNTS_BY_WORK_SQL = BOOK_BASE_SQL + "SELECT work_id, word, n FROM counts"

DOCUMENT_TOTALS_SQL = BOOK_BASE_SQL + "SELECT work_id, total FROM totals"

TERM_FREQUENCY_SQL = BOOK_BASE_SQL + "SELECT work_id, word, n, total, tf FROM tf"

TF_IDF_SQL = BOOK_BASE_SQL + "SELECT work_id, word, n, tf, idf, tf_idf FROM tfidf"

SCOPED_TF_IDF_SQL = BOOK_BASE_SQL + """,
sc AS (SELECT a.author_id, c.work_id, c.word, c.n FROM counts c JOIN authors a USING (work_id)),
st AS (SELECT author_id, work_id, sum(n) AS total FROM sc GROUP BY ALL),
sdf AS (SELECT author_id, word, count(*) AS df FROM sc GROUP BY ALL),
snd AS (SELECT author_id, count(*) AS nd FROM st GROUP BY ALL)
SELECT sc.author_id, sc.work_id, sc.word, sc.n, sc.n / st.total AS tf, ln(snd.nd / sdf.df) AS idf,
  (sc.n / st.total) * ln(snd.nd / sdf.df) AS tf_idf
FROM sc JOIN st USING (author_id, work_id) JOIN sdf USING (author_id, word) JOIN snd USING (author_id)
"""

SIGNATURE_WORDS_SQL = BOOK_BASE_SQL + """
SELECT * FROM (
  SELECT work_id, word, n, tf, idf, tf_idf,
    rank() OVER (PARTITION BY work_id ORDER BY tf_idf DESC)::INTEGER AS rank FROM tfidf)
WHERE rank <= 15
"""

BOOK_SIGNATURE_REPORT_SQL = BOOK_BASE_SQL + """
SELECT s.work_id, w.title, s.word, s.n, s.tf_idf, s.rank FROM (
  SELECT work_id, word, n, tf_idf,
    rank() OVER (PARTITION BY work_id ORDER BY tf_idf DESC)::INTEGER AS rank FROM tfidf) s
LEFT JOIN works w USING (work_id)
WHERE s.rank <= 15
"""

TOP_TFIDF_OVERALL_SQL = BOOK_BASE_SQL + """
SELECT * FROM (
  SELECT work_id, word, tf_idf, rank() OVER (ORDER BY tf_idf DESC)::INTEGER AS rank FROM tfidf)
WHERE rank <= 30
"""

TOP_WORDS_SQL = BOOK_BASE_SQL + """
SELECT * FROM (
  SELECT word, n, rank() OVER (ORDER BY n DESC)::INTEGER AS rank FROM (
    SELECT word, count(*) AS n FROM kept GROUP BY word))
WHERE rank <= 50
"""

TOP_WORDS_BY_WORK_SQL = BOOK_BASE_SQL + """
SELECT * FROM (
  SELECT work_id, word, n, rank() OVER (PARTITION BY work_id ORDER BY n DESC)::INTEGER AS rank FROM counts)
WHERE rank <= 30
"""

ORDER_BY_BEST_SCORE_SQL = BOOK_BASE_SQL + """
SELECT word, best, row_number() OVER (ORDER BY best ASC, word DESC)::INTEGER AS position FROM (
  SELECT word, max(tf_idf) AS best FROM (
    SELECT word, tf_idf, rank() OVER (PARTITION BY work_id ORDER BY tf_idf DESC) AS rk FROM tfidf)
  WHERE rk <= 15 GROUP BY word)
"""

AUTHOR_SIGNATURE_REPORT_SQL = SCOPED_TF_IDF_SQL.replace(
    "SELECT sc.author_id, sc.work_id, sc.word, sc.n,",
    "SELECT * FROM (SELECT author_id, work_id, word, tf_idf, "
    "rank() OVER (PARTITION BY author_id, work_id ORDER BY tf_idf DESC)::INTEGER AS rank FROM ("
    "SELECT sc.author_id, sc.work_id, sc.word, sc.n,",
) + ")) WHERE rank <= 15"

NORMALIZED_WORD_COUNTS_SQL = BOOK_BASE_SQL + """
SELECT a.author_id, nullif(regexp_extract(k.word, '[a-z'']+'), '') AS word, count(*) AS n
FROM kept k JOIN authors a USING (work_id) GROUP BY ALL
"""

WORD_PROPORTIONS_BY_AUTHOR_SQL = NORMALIZED_WORD_COUNTS_SQL.replace(
    "SELECT a.author_id,", "SELECT author_id, word, n, n / sum(n) OVER (PARTITION BY author_id) AS share FROM (SELECT a.author_id,"
) + ")"

PIVOT_PROPORTIONS_SQL = WORD_PROPORTIONS_BY_AUTHOR_SQL.replace(
    "SELECT author_id, word, n, n / sum(n)", "SELECT word, max(share) FILTER (WHERE author_id = 1) AS share_a, "
    "max(share) FILTER (WHERE author_id = 2) AS share_b FROM (SELECT author_id, word, n, n / sum(n)"
) + ") WHERE author_id IN (1, 2) GROUP BY word"

COMPARE_VOCABULARIES_SQL = (
    "SELECT word, share_a, share_b, log10(share_a) AS log_a, log10(share_b) AS log_b, "
    "log10(share_b) - log10(share_a) AS log_ratio FROM ("
    + PIVOT_PROPORTIONS_SQL
    + ") WHERE word IS NOT NULL AND share_a IS NOT NULL AND share_b IS NOT NULL"
)

TF_HISTOGRAM_SQL = BOOK_BASE_SQL + """,
under AS (SELECT work_id, tf FROM tf WHERE tf <= 0.0009::DOUBLE),
width AS (SELECT (0.0009::DOUBLE - min(tf)) / 29.0 AS w FROM under)
SELECT work_id, (CASE WHEN w = 0 THEN 0 ELSE ceil(tf / w - 0.5) END)::BIGINT AS bin, count(*) AS words
FROM under CROSS JOIN width GROUP BY ALL
"""

WORK_LENGTH_REPORT_SQL = BOOK_BASE_SQL + """
SELECT l.work_id, w.title, l.lines, coalesce(t.tokens, 0) AS tokens, coalesce(k.kept, 0) AS kept,
  coalesce(k.distinct_words, 0) AS "distinct"
FROM (SELECT work_id, count(*) AS lines FROM body GROUP BY work_id) l
LEFT JOIN (SELECT work_id, count(*) AS tokens FROM tokens GROUP BY work_id) t USING (work_id)
LEFT JOIN (SELECT work_id, sum(n)::BIGINT AS kept, count(*) AS distinct_words FROM counts GROUP BY work_id) k USING (work_id)
LEFT JOIN works w USING (work_id)
"""

BIGRAM_COUNTS_SQL = BOOK_BASE_SQL + """,
pairs AS (
  SELECT a.work_id, a.word AS word1, b.word AS word2
  FROM tokens a JOIN tokens b ON a.work_id = b.work_id AND a.line_no = b.line_no AND b.pos = a.pos + 1
)
SELECT work_id, word1, word2, count(*) AS n FROM pairs
WHERE word1 NOT IN (SELECT word FROM stop) AND word2 NOT IN (SELECT word FROM stop)
GROUP BY ALL
"""

BIGRAM_GRAPH_SQL = (
    "SELECT work_id, word1 AS src, word2 AS dst, n FROM (" + BIGRAM_COUNTS_SQL + ") WHERE n > 4"
)

DEGREE_CENTRALITY_SQL = (
    "SELECT word, count(*) AS degree FROM (SELECT unnest([src, dst]) AS word FROM ("
    + BIGRAM_GRAPH_SQL
    + ")) GROUP BY word"
)

RANK_BY_DOCUMENT_SQL = BOOK_BASE_SQL + """
SELECT work_id, word, n, tf, dense_rank() OVER (PARTITION BY work_id ORDER BY n DESC) AS rank
FROM tf WHERE n > 4
"""

INGEST_BOOK_CORPUS_SQL = BOOK_BASE_SQL + """
SELECT b.work_id, b.line_no, b.text, w.title, w.author, w.author_id
FROM body b LEFT JOIN works w USING (work_id)
"""
