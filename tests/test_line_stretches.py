"""Where a work's merged lines lie. Lines are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from corpuslab.sources import books


def test_a_works_merged_lines_stay_together_up_to_a_stretch(spark):
    when = F.lit(dt.datetime(2026, 1, 1))
    size = 1 << books.STRETCH_BITS
    lines = spark.range(3 * size).select(
        F.lit(7).cast("long").alias("work_id"), F.col("id").alias("line_no"), F.lit("red fox").alias("text"), when.alias("fetched_at")
    )
    merged = books.latest_lines(lines.unionByName(lines.limit(50)))
    stretch = F.floor(F.col("line_no") / size).alias("stretch")
    found = merged.select(stretch, F.spark_partition_id().alias("part"), "versions").groupBy("stretch").agg(
        F.count("*").alias("lines"), F.count_distinct("part").alias("parts"), F.max("versions").alias("versions")
    )
    assert sorted(tuple(r) for r in found.collect()) == [(0, size, 1, 1), (1, size, 1, 1), (2, size, 1, 1)]


def test_only_lines_that_stay_are_cleaned_and_each_once(spark):
    """Lines are made up for the test."""
    rows = [(1, 0, "*** START OF"), (1, 1, "kept\r"), (1, 2, None), (1, 3, "also kept"), (1, 4, "*** END OF\r"), (1, 5, "\r")]
    current = spark.createDataFrame(rows, "work_id long, line_no long, text string")
    body = books.body_lines(current, bounds=spark.createDataFrame([(1, 0, 4)], "work_id long, start_line long, end_line long"))
    assert sorted(body.collect()) == [(1, 1, "kept"), (1, 3, "also kept")]
    assert body._jdf.queryExecution().optimizedPlan().toString().count("EndsWith") == 1
