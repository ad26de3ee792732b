"""Keep word counts and signature words current while line versions stream in.

Book lines arrive as ``work_id, line_no, text, fetched_at`` rows, in any
order and batches, with exact repeats and later revisions among them. Each
micro-batch:

1. merges its rows into the stored current-line table (the greatest
   ``fetched_at`` wins, then the greatest text; merging is idempotent);
   lines and counts are kept in buckets of works, and only the buckets of the
   batch's works are read and written;
2. recomputes the word counts of the works the batch touched from their
   current lines (a revision can move a boilerplate marker, so a work is the
   unit of recomputation) and swaps them into the stored count table;
3. optionally rebuilds the signature-word table from all counts (idf depends
   on every work).

Every stored table is committed as a version named after the batch id, and a
table already at that version is left alone, so replaying a batch after a
stop changes nothing. Spark's checkpoint holds the stream's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from corpuslab.operators import ranking
from corpuslab.operators.frequency import term_counts, tf_idf
from corpuslab.operators.tokens import remove_stop_words, tokenize_words
from corpuslab.session import cut_lineage
from corpuslab.sources import books, store
from corpuslab.sources.lexicon import stop_lexicon
from corpuslab.sources.tables import BOOK_LINES, exact_glob, read_table, table_path
from corpuslab.streaming.state import default_root, state_folder

COUNTS_SCHEMA = StructType(
    [StructField("work_id", LongType()), StructField("word", StringType()), StructField("n", LongType())]
)
SIGNATURE_SCHEMA = "work_id long, title string, word string, n long, tf_idf double, rank int"


def _version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _current_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    df = store.read_current(spark, table_dir, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def work_counts(current_lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``work_id, word, n`` of the given works' current lines (boilerplate cut)."""
    body = books.body_lines(current_lines)
    kept = remove_stop_words(tokenize_words(body, keys=["work_id", "line_no"]), lexicon)
    return term_counts(kept, "work_id")


def signature_table(counts: DataFrame, works: DataFrame | None, k: int = 15) -> DataFrame:
    scored = tf_idf(counts, "work_id")
    top = ranking.top_with_ties(scored, "tf_idf", k, "work_id")
    if works is None:
        return top.select("work_id", F.lit(None).cast("string").alias("title"), "word", "n", "tf_idf", "rank")
    titles = works.select("work_id", "title")
    return top.join(titles, "work_id", "left").select("work_id", "title", "word", "n", "tf_idf", "rank")


def apply_line_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    lexicon: DataFrame,
    works: DataFrame | None = None,
    signatures: bool = False,
) -> None:
    """Fold one batch of line rows into the stored line, count and signature tables."""
    spark = batch.sparkSession
    version = _version(batch_id)
    lines_dir, counts_dir, sig_dir = f"{root}/lines", f"{root}/counts", f"{root}/signatures"
    rows = batch.select(*BOOK_LINES.fieldNames())
    # Only the works are kept: the lines are read where they landed, once, when they are merged.
    touched = cut_lineage(rows.select(F.col("work_id").alias("touched")).distinct())
    if touched.isEmpty():
        return

    if store.current_version(spark, lines_dir) != version:
        buckets = store.buckets_of(touched, lines_dir, "touched")
        stored = store.read_buckets(spark, lines_dir, BOOK_LINES, buckets)
        merged = books.latest_lines(stored.unionByName(rows)).select(*BOOK_LINES.fieldNames())
        store.write_buckets(merged, lines_dir, "work_id", buckets, version)

    if store.current_version(spark, counts_dir) != version:
        same_work = F.col("work_id").eqNullSafe(F.col("touched"))
        lines = store.read_buckets(spark, lines_dir, BOOK_LINES, store.buckets_of(touched, lines_dir, "touched"))
        buckets = store.buckets_of(touched, counts_dir, "touched")
        fresh = work_counts(lines.join(touched, same_work, "left_semi"), lexicon)
        others = store.read_buckets(spark, counts_dir, COUNTS_SCHEMA, buckets).join(touched, same_work, "left_anti")
        store.write_buckets(others.unionByName(fresh), counts_dir, "work_id", buckets, version)

    if signatures and store.current_version(spark, sig_dir) != version:
        counts = store.read_buckets(spark, counts_dir, COUNTS_SCHEMA)
        store.write_version(signature_table(counts, works), sig_dir, version=version)


def start_line_stream(
    lines: DataFrame,
    root: str,
    lexicon: DataFrame,
    works: DataFrame | None = None,
    signatures: bool = False,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start the micro-batch job over a streaming DataFrame of line rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_line_batch(batch, batch_id, root, lexicon, works, signatures)

    return (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BOOK_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def book_lines_stream_word_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the line table until caught up; return ``work_id, word, n``."""
    source = exact_glob(table_path(tables_dir, "book_lines"))
    lexicon = stop_lexicon(read_table(spark, tables_dir, "stop_words"))
    root = state_folder(spark, out_root or default_root(spark, "line_counts", source), source, lexicon)
    start_line_stream(line_stream(spark, source), root, lexicon).awaitTermination()
    return store.read_buckets(spark, f"{root}/counts", COUNTS_SCHEMA)


def incremental_signature_refresh(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the line table until caught up; return the refreshed signature table."""
    source = exact_glob(table_path(tables_dir, "book_lines"))
    lexicon = stop_lexicon(read_table(spark, tables_dir, "stop_words"))
    root = state_folder(spark, out_root or default_root(spark, "line_signatures", source), source, lexicon)
    works = read_table(spark, tables_dir, "works")
    start_line_stream(line_stream(spark, source), root, lexicon, works, signatures=True).awaitTermination()
    stored = _current_or_empty(spark, f"{root}/signatures", SIGNATURE_SCHEMA).drop("title")
    # Titles as the catalogue has them now, also for works that no batch has touched since.
    return stored.join(works.select("work_id", "title"), "work_id", "left").select("work_id", "title", "word", "n", "tf_idf", "rank")
