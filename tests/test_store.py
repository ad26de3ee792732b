"""Tables in buckets: they split as they grow, and small changes rewrite small parts. Rows are made up for the tests."""

import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from corpuslab.sources import store

SCHEMA = StructType([StructField("work_id", LongType()), StructField("text", StringType())])


def _replace(spark, table, rows, version):
    """Replace the given works' rows in the stored table."""
    new = spark.createDataFrame(rows, SCHEMA)
    buckets = store.buckets_of(new, table, "work_id")
    old = store.read_buckets(spark, table, SCHEMA, buckets)
    works = [r[0] for r in rows]
    kept = old.where(~old["work_id"].isin(works)) if works else old
    store.write_buckets(kept.unionByName(new), table, "work_id", buckets, version)


def test_buckets_split_and_small_changes_stay_small(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "BUCKET_ROWS", 100)
    rng, table, want = random.Random(1), f"{out_dir}/table", {}
    for version in range(6):
        works = [7] if version == 5 else rng.sample(range(2000), [30, 400, 10, 900, 3][version])
        rows = [(w, f"{version} {i}") for w in works for i in range(500 if w == 7 else 2)]
        want |= {w: sorted(r for r in rows if r[0] == w) for w in works}
        _replace(spark, table, rows, f"v{version}")
        stored = sorted(tuple(r) for r in store.read_buckets(spark, table, SCHEMA).collect())
        assert stored == sorted(r for own in want.values() for r in own)
    buckets = store.current_buckets(spark, table)
    assert len(buckets) > 16
    # The last change touched one work: one bucket of many was written.
    assert sum(v == "v5" for v in buckets.values()) == 1
    written = spark.read.parquet(store.version_path(table, "v5")).count()
    assert written < 500 + 200 < len(stored)


def test_one_large_key_does_not_split_its_bucket_for_ever(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "BUCKET_ROWS", 10)
    table = f"{out_dir}/table"
    for version in range(3):
        _replace(spark, table, [(1, str(i)) for i in range(500)] + [(None, "no work")], f"v{version}")
        assert list(store.current_buckets(spark, table)) == [store.WHOLE]


def test_tables_of_an_earlier_form_are_refused(spark, out_dir):
    store.commit(spark, f"{out_dir}/table", "v0", "3,4")
    with pytest.raises(ValueError, match="earlier version"):
        store.read_buckets(spark, f"{out_dir}/table", SCHEMA)
