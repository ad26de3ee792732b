"""Stop-word lexicons.

The lexicon is a small table of ``word, lexicon`` rows. Words are used exactly
as stored: no trimming, case folding or apostrophe folding, so ``it's`` and
``it’s`` are different entries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_lexicon(stop_words: DataFrame, lexicons: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct word among the chosen lexicons (all by default)."""
    rows = stop_words
    if lexicons is not None:
        rows = rows.where(F.col("lexicon").isin(list(lexicons)))
    return rows.where(F.col("word").isNotNull()).select("word").distinct()


def extend_stop_lexicon(lexicon: DataFrame, extra: Iterable[str] = ("it's",)) -> DataFrame:
    """Append custom words to a lexicon; words already present change nothing."""
    spark = lexicon.sparkSession
    custom = spark.createDataFrame([(w,) for w in extra], "word string")
    return lexicon.select("word").unionByName(custom).distinct()
