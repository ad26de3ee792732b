"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact, pack.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with all their columns; the last returns pieces of packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm import decontamination, labelled, packing, pii, shingle_join, tokens, toxicity
from corpuslab.session import ensure_checkpoint_dir
from corpuslab.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels doesn't find toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn(docs, labels, labelled.fold("doc_id", 4) != 2))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, null being the largest.

    Ids may be missing or repeated, so rows are told apart by their file and
    their place in it; ``docs`` must be read from Parquet files.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", place.alias("place"))
    groups = shingle_join.near_duplicates(docs.select(row.alias("row"), "text"), key="row")
    copies = groups.filter(~F.col("row").eqNullSafe(F.col("component_id"))).select("row.place")
    whole = docs.select(place.alias("place"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return whole.join(copies, "place", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences of 1024."""
    return packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Each stage's result is stored in a new folder of the shared checkpoint
    folder and read from there, so a lost executor never repeats earlier stages.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
