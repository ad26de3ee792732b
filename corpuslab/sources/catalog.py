"""Catalogue lookups: find an author's works and label works for display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["work_id", "title", "author", "author_id", "language", "has_text"]


def author_of(works: DataFrame, work_id: int) -> Column:
    """The author string of one work, as a scalar subquery column."""
    return works.where(F.col("work_id") == F.lit(work_id)).select(F.max("author")).scalar()


def catalog_lookup(works: DataFrame, author) -> DataFrame:
    """Catalogue rows whose author equals ``author`` exactly (case, spaces, Unicode form).

    ``author`` is a string or a column expression; a null author never matches.
    """
    value = author if isinstance(author, Column) else F.lit(author)
    return works.where(F.col("author") == value).select(*CATALOG_COLUMNS)


def catalog_head(works: DataFrame, author, k: int = 30) -> DataFrame:
    """The ``k`` entries of an author with the smallest work ids, numbered from 1.

    ``orderBy().limit()`` becomes a bounded top-k (TakeOrderedAndProject), so
    the numbering window only ever sees ``k`` rows.
    """
    top = catalog_lookup(works, author).select("work_id", "title", "author").orderBy("work_id").limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy("work_id")))


def label_documents(
    work_ids: DataFrame, mapping: DataFrame | dict | None = None, works: DataFrame | None = None,
    default: str = "other",
) -> DataFrame:
    """Map work ids to display labels; ids outside the mapping get ``default``.

    ``mapping`` is a dict ``{work_id: label}`` or a DataFrame ``work_id, label``.
    Without one, each catalogued work is labelled with its own title.
    """
    spark = work_ids.sparkSession
    if mapping is None:
        if works is None:
            raise ValueError("label_documents needs a mapping or the catalogue")
        mapping = works.select("work_id", F.col("title").alias("label"))
    elif isinstance(mapping, dict):
        mapping = spark.createDataFrame(
            [(int(k), v) for k, v in mapping.items()], "work_id long, label string"
        )
    mapping = mapping.groupBy("work_id").agg(F.max("label").alias("label"))
    ids = work_ids.select("work_id").distinct()
    return ids.join(mapping, "work_id", "left").select(
        "work_id",
        F.when(F.col("label").isNotNull(), F.col("label")).otherwise(F.lit(default)).alias("label"),
    )
