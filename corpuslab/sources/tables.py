"""Declared schemas of the raw inputs and a reader that enforces them.

Each input lives as ``<tables_dir>/<name>.parquet``. Reading with a declared
schema keeps jobs from depending on inference and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORKS = T.StructType(
    [
        T.StructField("work_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("rights", T.StringType()),
        T.StructField("has_text", T.BooleanType()),
        T.StructField("shelves", T.ArrayType(T.StringType())),
        T.StructField("added_at", T.TimestampType()),
    ]
)

BOOK_LINES = T.StructType(
    [
        T.StructField("work_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# A landed file as a directory listing returns it (same shape for Word and
# subtitle files).
LANDED_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

STOP_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("lexicon", T.StringType()),
    ]
)

SCHEMAS = {
    "works": WORKS,
    "book_lines": BOOK_LINES,
    "word_files": LANDED_FILES,
    "subtitle_files": LANDED_FILES,
    "stop_words": STOP_WORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    Spark's file stream source takes a folder or a glob; wrapping the last
    character in brackets lets a single landed file be streamed as it is.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
