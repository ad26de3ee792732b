"""Session helpers: shared storage locations and a local session for tools.

Jobs never pick a machine-local folder on their own. Lineage cuts go to the
cluster's ``spark.checkpoint.dir``; stored job outputs go under
``corpuslab.output.dir`` when set, else under ``spark.sql.warehouse.dir``.
Both are shared locations on a real cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "corpuslab.output.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs of this library."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(warehouse_dir(spark), "corpuslab")


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only when none is configured.

    The cluster's ``spark.checkpoint.dir`` always wins. Only a local session
    that has none (as in tests) uses a folder under the warehouse; elsewhere
    that could be a folder on one machine's own disk, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    target = configured or _join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable checkpoint storage and return it.

    Used by iterative operators (components, numbering) so a lost executor
    recomputes from the checkpoint instead of the whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` materialised once, with a broadcast hint when it has at most ``max_rows`` rows.

    For small key or per-group tables joined to large ones, where the
    optimizer's estimate (a filtered scan of a large table) would otherwise
    plan a shuffle of the large side. Above the bound the join stays a
    shuffle join.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def local_session(app: str = "corpuslab", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for command-line use and tests (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
