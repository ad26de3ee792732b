"""Continuous ingest of landed subtitle and Word files.

The source is a stream of file-listing rows (``path, modified_at, length,
content``): Spark's file stream source over landing folders of listing files,
or any streaming DataFrame of that shape. Each micro-batch is parsed with the
same batch readers and appended under ``batch=<id>`` folders of the output
tables. Spark's checkpoint records which files belong to which batch id, and
a re-run of a batch after a failure overwrites that batch's folders, so every
file is applied exactly once and a stop at any point loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslab.session import cut_lineage
from corpuslab.sources import docx, subtitles
from corpuslab.sources.tables import LANDED_FILES, exact_glob, table_path
from corpuslab.streaming.state import default_root, state_folder


def landed_files(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of listing rows from Parquet listing files under ``source`` (a folder or a file)."""
    reader = spark.readStream.schema(LANDED_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _append(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batches of an append-only output table (empty when nothing landed yet)."""
    try:
        return spark.read.parquet(table_dir).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _earlier_batches(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame:
    """Digest rows appended by batches before ``batch_id`` (a re-run ignores its own)."""
    try:
        rows = spark.read.parquet(table_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "digest string, path string, modified_at timestamp")
        raise
    return rows.where(F.col("batch").cast("long") < F.lit(batch_id)).drop("batch")


CUE_SCHEMA = (
    "path string, series string, season_num int, episode_num int, cue_id long, "
    "time_in string, time_out string, text string"
)
PARAGRAPH_SCHEMA = "path string, doc string, para_no long, text string"


def start_subtitle_ingest(files: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Parse each batch of landed subtitle files into the cue and quarantine tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = cut_lineage(batch)
        _append(subtitles.undecodable_files(landed), f"{out_root}/quarantine_files", batch_id)
        _append(subtitles.bad_cues(landed), f"{out_root}/quarantine_cues", batch_id)
        _append(subtitles.read_subtitle_cues(landed), f"{out_root}/cues", batch_id)

    return (
        files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_word_file_ingest(files: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Parse each batch of landed Word files; record unreadable files and copies.

    A file is recorded as a copy when a file with the same content landed in
    an earlier batch, or earlier (by upload time, then path) in the same batch.
    Copies still yield their paragraphs, so the paragraph table equals a batch
    read of every readable file.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = cut_lineage(docx.parse_docx(batch))
        landed = docx.parsed_files(parsed)
        _append(docx.unreadable(landed), f"{out_root}/quarantine", batch_id)
        seen = _earlier_batches(landed.sparkSession, f"{out_root}/digests", batch_id)
        firsts = landed.groupBy("digest").agg(F.min(F.struct("modified_at", "path")).alias("_first"))
        earlier = seen.groupBy("digest").agg(F.min(F.struct("modified_at", "path")).alias("_seen"))
        copies = (
            landed.select("path", "digest")
            .join(firsts, "digest")
            .join(earlier, "digest", "left")
            .where(F.col("_seen").isNotNull() | (F.col("path") != F.col("_first.path")))
            .select("path", F.coalesce(F.col("_seen.path"), F.col("_first.path")).alias("kept_path"))
        )
        _append(copies, f"{out_root}/copies", batch_id)
        _append(landed.select("digest", "path", "modified_at"), f"{out_root}/digests", batch_id)
        _append(docx.parsed_paragraphs(parsed).drop("modified_at"), f"{out_root}/paragraphs", batch_id)

    return (
        files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def subtitle_stream_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the subtitle ingest over the landed listing until caught up; return the cue table."""
    source = exact_glob(table_path(tables_dir, "subtitle_files"))
    root = state_folder(spark, out_root or default_root(spark, "subtitle_stream", source), source)
    query = start_subtitle_ingest(landed_files(spark, source), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return read_appended(spark, f"{root}/cues", CUE_SCHEMA).select(*subtitles.CUE_COLUMNS)


def word_files_stream_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the Word-file ingest over the landed listing until caught up; return paragraphs."""
    source = exact_glob(table_path(tables_dir, "word_files"))
    root = state_folder(spark, out_root or default_root(spark, "word_file_stream", source), source)
    query = start_word_file_ingest(landed_files(spark, source), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return read_appended(spark, f"{root}/paragraphs", PARAGRAPH_SCHEMA).select("path", "doc", "para_no", "text")
