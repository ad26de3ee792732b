"""Stream state that belongs to the files it was made from.

Spark's file source never reads a path twice, so a stream that goes on after
its input was rewritten would keep the old rows. The applied files' paths, sizes
and modification times are therefore stored beside the state. New files
continue it. If an applied file has changed or gone, or the stop words have
changed, the stream starts again in a new folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.session import output_path, run_id
from corpuslab.sources import store

APPLIED = "path string, length long, modified_at timestamp, state string, lexicon long"


def default_root(spark: SparkSession, job: str, source: str) -> str:
    return output_path(spark, job, hashlib.sha1(source.encode()).hexdigest()[:12])


def state_folder(spark: SparkSession, root: str, source: str, lexicon: DataFrame | None = None) -> str:
    """The folder under ``root`` for the state of a stream over the files at ``source``."""
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source)
        .select("path", "length", F.col("modificationTime").alias("modified_at"))
    )
    words = 0 if lexicon is None else lexicon.select("word").distinct().agg(F.bit_xor(F.xxhash64("word"))).first()[0] or 0
    applied = store.read_current(spark, f"{root}/inputs", APPLIED)
    last = applied.first() if applied is not None else None
    state = last["state"] if last else None
    if last and (last["lexicon"] != words or not applied.join(found, ["path", "length", "modified_at"], "left_anti").isEmpty()):
        state = None
    state = state or run_id()
    store.write_version(found.select("*", F.lit(state).alias("state"), F.lit(words).cast("long").alias("lexicon")), f"{root}/inputs")
    return f"{root}/{state}"
