"""The operators applied to whole tables: functions of (spark, tables_dir).

``tables_dir`` holds ``documents``, ``labels``, ``embeddings``, ``benchmark``
and ``pages`` as ``<name>.parquet``. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm import decontamination, filter_audit, labelled, near_vectors, packing, pii, quality, shingle_join, suffix_tree, token_files, tokens, toxicity, urls
from corpuslab.session import ensure_checkpoint_dir
from corpuslab.sources.tables import table_path

#: Score from which a document gets label 1.
THRESHOLD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of shingles and the group of near copies that it is in."""
    return shingle_join.near_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links of cosine 0.95 or more, its group, and whether it is the one to keep."""
    return near_vectors.near_duplicates(_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's probability by the suffix tree and by word frequencies; a tenth of the documents is held out."""
    fold = labelled.fold("doc_id", 10)
    scored = suffix_tree.text_scores(_table(spark, tables_dir, "documents"), fold != 0)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and where."""
    return decontamination.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _judged(scored: DataFrame, fold, held: int) -> DataFrame:
    return scored.select("doc_id", (fold == held).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    docs, fold = _table(spark, tables_dir, "documents"), labelled.fold("doc_id", 4)
    return _judged(toxicity.toxicity(docs, toxicity.learn(docs, _table(spark, tables_dir, "labels"), fold != 2)), fold, 2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out."""
    docs, fold = _table(spark, tables_dir, "documents"), labelled.fold("doc_id", 5)
    return _judged(quality.quality(docs, quality.learn(docs, _table(spark, tables_dir, "labels"), fold != 0)), fold, 0)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of the four kinds found by form, a digest of their spans, and all spans."""
    found = pii.personal_data(_table(spark, tables_dir, "documents"))
    by_form = F.filter("spans", lambda s: s["kind"].isin(*pii.KINDS[:4]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS[:4]), F.sha2(pii.spans_text(by_form), 256).alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 2048 tokens."""
    return tokens.token_counts(_table(spark, tables_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to leave out by their URL, and by which rule."""
    return urls.filter_urls(_table(spark, tables_dir, "pages"), urls.learn(urls.labelled_urls(spark)))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, step by step, in all 120 orders, and which labelled documents that costs."""
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failures = filter_audit.text_failures(_table(spark, tables_dir, "documents"), keep=["source"]).join(labels, "doc_id", "left")
    return filter_audit.order_audit(failures, "ABCDE", part="source", losses={"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back: where each document's ids lie, how many there are, and their checksum."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, tables_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    return token_files.read_token_files(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
