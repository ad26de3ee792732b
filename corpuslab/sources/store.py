"""Stored tables with atomic replacement.

A stored table is a folder holding complete versions (``v-<id>/``) and a
small commit log (``_log/``, Parquet). A writer first writes a new version in
full, then appends one row naming it to the log; readers take the newest
logged version. A crash before the log row leaves the previous version in
force, so replacing a table is atomic for readers, and a job re-run with the
same version id (such as a stream's batch id) simply rewrites that version.
Old versions are kept; pruning them is left to the table's owner.

A table that changes in few places can be kept in buckets of a key. A version
then holds only the buckets that it replaces, the log names them, and readers
take each bucket from the newest version that has it. The table starts as one
bucket, and a bucket that has grown too large is replaced by smaller ones, so
a small change rewrites a small part of the table, however large that is.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from corpuslab.session import cut_lineage

LOG = "_log"


def new_version_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def version_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/v-{version}"


def write_version(
    df: DataFrame,
    table_dir: str,
    version: str | None = None,
    partition_by: list[str] | None = None,
    note: str = "",
    **options: str,
) -> str:
    """Write ``df`` as a new version of the table and commit it; returns the version id.

    ``options`` are the Parquet writer's, such as ``compression``.
    """
    version = version or new_version_id()
    writer = df.write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(table_dir, version))
    commit(df.sparkSession, table_dir, version, note)
    return version


def commit(spark: SparkSession, table_dir: str, version: str, note: str = "") -> None:
    """Name a completely written version in the table's log."""
    entry = spark.createDataFrame(
        [(version, note)], "version string, note string"
    ).withColumn("committed_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/{LOG}")


def committed_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table_dir.rstrip('/')}/{LOG}")
    except Exception as exc:  # no log yet: the table was never committed
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    log = committed_versions(spark, table_dir)
    if log is None:
        return None
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None when nothing was committed yet."""
    version = current_version(spark, table_dir)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(table_dir, version))


#: Rows that a bucket may hold besides those of its largest key.
BUCKET_ROWS = 1 << 20

#: The whole table. Bucket "d-p" has the keys whose hash leaves p when divided by 2^d.
WHOLE = "0-0"


def _parsed(bucket: str) -> tuple[int, int]:
    depth, _, place = bucket.partition("-")
    if not place:
        raise ValueError("this table's buckets were stored by an earlier version of the library; write it anew in another folder")
    return int(depth), int(place)


def _name(depth: int, place: int) -> str:
    return f"{depth}-{place}"


def _bucket(key: str, buckets: Iterable[str]) -> Column:
    """Which of ``buckets`` a row belongs to, null if to none."""
    places: dict[int, list[int]] = {}
    for depth, place in map(_parsed, buckets):
        places.setdefault(depth, []).append(place)

    def at(depth: int) -> Column:
        place = F.pmod(F.hash(key), F.lit(1 << depth))
        name = F.concat(F.lit(f"{depth}-"), place)
        return name if len(places[depth]) == 1 << depth else F.when(place.isin(places[depth]), name)

    return F.coalesce(*map(at, places))


def current_buckets(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The table's buckets, each with the newest version that has it; none when nothing was committed yet."""
    log = committed_versions(spark, table_dir)
    if log is None:
        return {}
    newest = log.select("version", F.explode(F.split("note", ",")).alias("bucket")).groupBy("bucket").agg(F.max("version").alias("version"))
    found = {r["bucket"]: r["version"] for r in newest.collect()}
    split = {_name(d, place % (1 << d)) for depth, place in map(_parsed, found) for d in range(depth)}
    return {bucket: version for bucket, version in found.items() if bucket not in split}


def buckets_of(rows: DataFrame, table_dir: str, key: str) -> list[str]:
    """The buckets of the table that the keys of ``rows`` belong to."""
    buckets = current_buckets(rows.sparkSession, table_dir) or {WHOLE: ""}
    return [r[0] for r in rows.select(_bucket(key, buckets)).distinct().collect()]


def _split(df: DataFrame, key: str, buckets: list[str]) -> list[str]:
    """``buckets``, those that have become too large replaced by the parts to split them into."""
    keys = df.groupBy(_bucket(key, buckets).alias("bucket"), key).agg(F.count("*").alias("n"))
    rest = keys.groupBy("bucket").agg((F.sum("n") - F.max("n")).alias("rest")).where(F.col("rest") > BUCKET_ROWS)
    large = {r["bucket"]: r["rest"] for r in rest.collect()}
    parts = []
    for bucket in buckets:
        depth, place = _parsed(bucket)
        more = (large.get(bucket, 0) // BUCKET_ROWS).bit_length()
        parts += [_name(depth + more, place + (i << depth)) for i in range(1 << more)]
    return parts


def write_buckets(df: DataFrame, table_dir: str, key: str, buckets: list[str], version: str) -> None:
    """Replace the given ``buckets`` of the table by the rows of ``df``, which has rows of no others.

    Rows are gathered by bucket for writing; adaptive execution splits a
    bucket that is much larger than the rest over several tasks.
    """
    stored = cut_lineage(df)
    parts = _split(stored, key, buckets)
    gathered = stored.withColumn("bucket", _bucket(key, parts)).hint("rebalance", F.col("bucket"))
    gathered.write.mode("overwrite").partitionBy("bucket").parquet(version_path(table_dir, version))
    commit(df.sparkSession, table_dir, version, ",".join(sorted(parts)))


def read_buckets(spark: SparkSession, table_dir: str, schema: StructType, only: list[str] | None = None) -> DataFrame:
    """The newest rows of the table's buckets, or of ``only`` some; empty when nothing was committed yet."""
    held: dict[str, list[str]] = {}
    for bucket, version in current_buckets(spark, table_dir).items():
        if only is None or bucket in only:
            held.setdefault(version, []).append(bucket)
    rows = spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("bucket", StringType())])
    for version, buckets in sorted(held.items()):
        part = spark.read.schema(stored).parquet(version_path(table_dir, version))
        rows = rows.unionByName(part.where(F.col("bucket").isin(buckets)).drop("bucket"))
    return rows
