"""Global ordered numbering without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead, rows are range-partitioned and sorted, each partition numbers its
own rows, and a small table of per-partition row counts (one row per
partition, so its size is bounded by the partition count) supplies offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sequence_number(df: DataFrame, order: Sequence[str | Column], name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order`` over the whole DataFrame.

    Ties in ``order`` are numbered in an arbitrary but fixed order; the sorted
    rows are checkpointed so every later use sees the same numbering.
    """
    order = list(order)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + row_in_part + 1)
        .drop("_pid", "_mid", "_off")
    )
