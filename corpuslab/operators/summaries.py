"""Statistics behind charts: a capped histogram and box-plot summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, value: str, by: str | Sequence[str] = (), bins: int = 30, cap: float = 0.0009
) -> DataFrame:
    """Count rows per (``by``, bin) for values at most ``cap``.

    Values above the cap are dropped, not clamped. With ``m`` the smallest
    kept value over all groups, the bin width is ``w = (cap - m) / (bins - 1)``
    and ``bin = ceil(value / w - 0.5)``; when ``w`` is 0 everything goes to
    bin 0. Empty bins have no row. Output: ``by``, ``bin`` (long), ``words``.
    """
    keys = [by] if isinstance(by, str) else list(by)
    under = df.where(F.col(value) <= F.lit(cap))
    smallest = under.select(F.min(value)).scalar()
    width = (F.lit(cap) - smallest) / F.lit(bins - 1)
    bin_col = F.when(width == 0, F.lit(0).cast("long")).otherwise(
        F.ceil(F.col(value) / width - F.lit(0.5)).cast("long")
    )
    return under.groupBy(*keys, bin_col.alias("bin")).agg(F.count("*").alias("words"))


def box_summary(df: DataFrame, value: str, by: str | Sequence[str]) -> DataFrame:
    """Box-plot statistics per group.

    Quartiles interpolate linearly between order statistics at positions
    ``(count - 1) * p``. Whiskers reach the furthest values within 1.5 IQR
    of the box; ``outliers`` counts values beyond them. Two passes over the
    values: one aggregation for the quartiles, then one for the whiskers
    after joining the quartiles back per group.
    """
    keys = [by] if isinstance(by, str) else list(by)
    quart = df.groupBy(*keys).agg(
        F.count(value).alias("count"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    quart = quart.select(
        *keys,
        "count",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    fences = quart.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = (
        df.where(v.isNotNull())
        .join(fences, keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(inside, v)).alias("low"),
            F.max(F.when(inside, v)).alias("high"),
            F.count(F.when(~inside, 1)).alias("outliers"),
        )
    )
    return quart.join(whiskers, keys).select(
        *keys, "count", "q1", "median", "q3", "low", "high", "outliers"
    )
