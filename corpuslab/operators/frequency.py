"""Word counts, document totals, term frequency, tf-idf and word shares.

Counting always happens before any join on ``word``: the hash aggregation
combines map-side, so a hot document or a very common word costs one partial
row per task instead of one row per token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def term_counts(tokens: DataFrame, by: str | Sequence[str] = (), word: str = "word") -> DataFrame:
    """One row per (``by``..., word) with its number of occurrences ``n``."""
    keys = _as_list(by) + [word]
    return tokens.groupBy(*keys).agg(F.count("*").alias("n"))


def document_totals(counts: DataFrame, doc: str | Sequence[str]) -> DataFrame:
    """Token total per document from a count table."""
    return counts.groupBy(*_as_list(doc)).agg(F.sum("n").alias("total"))


def term_frequency(counts: DataFrame, doc: str | Sequence[str]) -> DataFrame:
    """Counts with the document ``total`` attached and ``tf = n / total``."""
    docs = _as_list(doc)
    totals = document_totals(counts, docs)
    return counts.join(totals, docs, "left").withColumn("tf", F.col("n") / F.col("total"))


def tf_idf(
    counts: DataFrame,
    doc: str | Sequence[str],
    scope: str | Sequence[str] | None = None,
    word: str = "word",
) -> DataFrame:
    """Unsmoothed tf-idf: ``tf = n/total``, ``idf = ln(N/df)``, ``tf_idf = tf*idf``.

    ``counts`` has one row per document and word. N is the number of documents
    in the count table and df the number of them containing the word. With
    ``scope`` the statistics are computed separately within each scope value
    (for example per author), so a one-document scope scores 0 throughout.
    Output: the count columns plus ``total``, ``tf``, ``idf``, ``tf_idf``.
    """
    docs = _as_list(doc)
    scopes = _as_list(scope)
    with_tf = term_frequency(counts, scopes + docs)
    doc_freq = counts.groupBy(*(scopes + [word])).agg(F.count("*").alias("_df"))
    scored = with_tf.join(doc_freq, scopes + [word])
    n_docs_rows = counts.select(*(scopes + docs)).distinct()
    if scopes:
        n_docs = n_docs_rows.groupBy(*scopes).agg(F.count("*").alias("_n_docs"))
        scored = scored.join(n_docs, scopes)
        n_docs_col = F.col("_n_docs")
    else:
        # One number for the whole corpus: a scalar subquery, no join needed.
        n_docs_col = n_docs_rows.select(F.count("*")).scalar()
    idf = F.log(n_docs_col / F.col("_df"))
    return (
        scored.withColumn("idf", idf)
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
        .drop("_df", "_n_docs")
    )


def word_shares(counts: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """``share = n / (sum of n in the group)`` for each row of a count table.

    Group totals come from an aggregation joined back (groups are few and
    large, so a window per group would put a whole group in one task).
    """
    keys = _as_list(by)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("_group_total"))
    return counts.join(totals, keys).withColumn("share", F.col("n") / F.col("_group_total")).drop("_group_total")
