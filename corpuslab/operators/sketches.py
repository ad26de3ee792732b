"""Approximate statistics for very large corpora.

* distinct words: HyperLogLog++ (``approx_count_distinct``), per document and
  for the corpus in one ``rollup`` pass;
* term-frequency quantiles: Greenwald-Khanna style ``percentile_approx``;
* heavy hitters: Spark's frequent-items summaries, whose estimate is never
  below the true count and exceeds it by a bounded share of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A summary that tracks m words overestimates by at most this / m of all rows.
ERROR_SIZE = 3.5 * 0.75

#: Groups in which summaries are merged before the last merge.
MERGES = 1000


def approx_distinct(df: DataFrame, value: str, by: str, rsd: float = 0.01) -> DataFrame:
    """``by, estimate``: distinct ``value`` per ``by`` plus one row with ``by`` null for all."""
    est = F.approx_count_distinct(value, rsd)
    return df.rollup(by).agg(F.greatest(est, F.lit(1)).cast("long").alias("estimate"))


def approx_quantiles(
    df: DataFrame, value: str, by: str, probs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``by, count, q…``: exact count and approximate quantiles per group."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(by).agg(F.count("*").alias("count"), q.alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select(by, "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(words: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``word, n_est`` for every word with count at least ``phi * N``; null words don't count.

    No word below ``(phi - eps) * N`` appears, and ``n <= n_est <= n + eps*N``.
    Tasks summarise their own rows and summaries of a fixed size are merged,
    in ``MERGES`` groups first, so neither the vocabulary nor the number of
    tasks decides how much one task reads.
    """
    k = math.ceil(1 / (phi - eps))  # no more words can reach an estimate of phi * N
    tracked = max(math.ceil(ERROR_SIZE / eps), k)
    placed = words.where(F.col("word").isNotNull()).select("word", F.pmod(F.spark_partition_id(), F.lit(MERGES)).alias("part"))
    parts = placed.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("summary"), F.count("*").alias("n"))
    # Grouped, as combining fails in a partition without summaries, which has no groups.
    whole = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"), F.sum("n").alias("total"))
    found = whole.select("total", F.expr(f"inline(approx_top_k_estimate(summary, {k}))"))
    return found.where(F.col("count") >= phi * F.col("total")).select(F.col("item").alias("word"), F.col("count").alias("n_est"))
