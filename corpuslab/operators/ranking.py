"""Top-k with ties, dense frequency ranks and chart ordering.

Ranks follow SQL ``rank()``: 1 plus the number of rows of the group with a
strictly greater score. No step here sends a whole group to one task.
``rank() <= k`` is planned as a window group limit: every map task keeps at
most its own top ``k`` rows (with ties) per group before the shuffle, so a
reducer receives a number of rows bounded by the answer's size times the
number of map tasks, however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.operators.ordering import sequence_number


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def top_with_ties(
    df: DataFrame, score: str, k: int, by: str | Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Rows whose rank by descending ``score`` within ``by`` is at most ``k``.

    Every row tied at the k-th score is kept, so a group can return more than
    ``k`` rows. Rows with a null score are never ranked. Adds ``rank_col``
    (int). The map-side limit applies while ``k`` is at most the session's
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default);
    raise that setting for a larger ``k``.
    """
    keys = _as_list(by)
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc())
    return (
        df.where(F.col(score).isNotNull())
        .withColumn(rank_col, F.rank().over(w))
        .where(F.col(rank_col) <= F.lit(k))
    )


def dense_rank_by(
    df: DataFrame, value: str, by: str | Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Dense rank of ``value`` (descending) within ``by``, as a long.

    Ranking runs over the distinct values only (T tokens have at most
    sqrt(2T) distinct counts), and the ranks are joined back on the value.
    """
    keys = _as_list(by)
    levels = df.select(*keys, value).distinct()
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
        ranks = levels.withColumn(rank_col, F.dense_rank().over(w).cast("long"))
    else:
        ranks = sequence_number(levels, [F.col(value).desc()], rank_col)
    return df.join(ranks, keys + [value])


def order_positions(
    df: DataFrame, order: Sequence, by: str | Sequence[str] = (), position: str = "position"
) -> DataFrame:
    """Number rows from 1 in ``order`` within ``by`` (int), for chart ordering."""
    keys = _as_list(by)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(position, F.row_number().over(w))
    return sequence_number(df, list(order), position).withColumn(position, F.col(position).cast("int"))


def order_by_best_score(df: DataFrame, score: str = "tf_idf", word: str = "word") -> DataFrame:
    """Distinct words ordered by their best score, ascending; ties by word descending."""
    best = df.groupBy(word).agg(F.max(score).alias("best"))
    return order_positions(best, [F.col("best").asc(), F.col(word).desc()])


def order_by_mean_score(
    df: DataFrame, score: str = "n", by: str | Sequence[str] = (), word: str = "word"
) -> DataFrame:
    """Distinct words per ``by`` ordered by their mean score, ascending; ties by word."""
    keys = _as_list(by)
    mean = df.groupBy(*keys, word).agg(F.avg(score).alias("mean"))
    return order_positions(mean, [F.col("mean").asc(), F.col(word).asc()], keys)
