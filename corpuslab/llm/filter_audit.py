"""What each quality filter removes, in every order in which the filters could run.

Filters that run one after the other hide each other's work: a document that
fails two of them is removed by whichever comes first. The audit needs no run
for each order. Documents are counted by the set of filters that they fail,
and each set is added to all orders at once.

Orders are ranked as in a dictionary, so those that begin alike have
neighbouring ranks. A document is removed at step k where k - 1 filters that
it passes come first and one that it fails comes next. The orders with one
such beginning are an interval of ranks. Counts are added where an interval
begins and taken off where it ends, and running sums give every order's totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.session import cut_lineage

#: What text filters look at: white space between words, capitals, and signs of markup.
SPACE, CAPITALS, MARKUP = r"[\x20\x09-\x0D]+", "[A-Z]+", r"[#$%&*|]"


def text_failures(docs: DataFrame, *, key: str = "doc_id", text: str = "text", keep: Sequence[Column | str] = ()) -> DataFrame:
    """``key``, the columns ``keep``, and whether each document fails the filters A to E.

    A: fewer than 50 words. B: less than 65 % of the words are distinct. C:
    more than 5 % capitals. D: signs of markup. E: another document with a
    smaller key has the same text. Null texts count as empty. A missing key
    counts as the largest, and rows that share a key aren't each other's copies.
    """
    given = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"), *keep)
    others = [c for c in given.columns if c not in ("_key", "_text")]
    letters = given.withColumn("_trimmed", F.btrim("_text", F.lit(" \t\n\x0b\f\r"))).withColumn("_words", F.split("_trimmed", SPACE))
    n = F.when(F.col("_trimmed") == "", 0).otherwise(F.size("_words"))
    distinct = F.when(F.col("_trimmed") == "", 0).otherwise(F.size(F.array_distinct("_words")))
    capitals = F.length("_text") - F.length(F.regexp_replace("_text", CAPITALS, ""))
    counted = letters.select("_key", *others, F.unhex(F.sha2("_text", 256)).alias("_same"), n.alias("_n"), distinct.alias("_distinct"),
                             (100 * capitals > 5 * F.length("_text")).alias("C"), F.col("_text").rlike(MARKUP).alias("D"))
    rows = cut_lineage(counted.select("_key", *others, "_same", (F.col("_n") < 50).alias("A"), (100 * F.col("_distinct") < 65 * F.col("_n")).alias("B"), "C", "D"))
    first = rows.groupBy("_same").agg(F.min("_key").alias("_first")).select(F.col("_same").alias("_text"), "_first")
    # The key is part of the join, so that copies by the thousand don't meet in one task.
    joined = rows.join(first, (F.col("_same") == F.col("_text")) & F.col("_key").eqNullSafe(F.col("_first")), "left")
    return joined.select(F.col("_key").alias(key), *others, "A", "B", "C", "D", F.col("_text").isNull().alias("E"))


def removal_intervals(filters: int, failed: int) -> Iterator[tuple[int, int, int]]:
    """(step, first rank, last rank + 1) of the orders that remove a document.

    ``failed`` has a bit for each filter that the document fails, the first filter lowest.
    """

    def after(passed: list[int], rank: int) -> Iterator[tuple[int, int, int]]:
        rest = [f for f in range(filters) if f not in passed]
        width = factorial(len(rest) - 1)
        for place, f in enumerate(rest):
            low = rank + place * width
            if failed >> f & 1:
                yield len(passed), low, low + width
            else:
                yield from after([*passed, f], low)

    return after([], 0) if failed else iter(())


def order_audit(failures: DataFrame, filters: Sequence[str], *, part: str, losses: dict[str, Column]) -> DataFrame:
    """What each step of each order of ``filters`` does to each ``part`` of the documents.

    ``failures`` has a boolean column for each filter. ``losses`` names
    conditions whose documents are counted where they are removed; a null
    condition doesn't hold, and a null part counts as an empty string.

    Returns ``part``, ``filter_order``, ``step``, and numbers of documents:
    ``kept`` after the step; ``removed`` in it; ``redundant``, which fail its
    filter but were removed earlier; ``unique_fails``, which fail no other
    filter; one column for each of ``losses``; ``shapley``, removed by the
    step's filter over all orders. No documents, no rows.
    """
    n, names = len(filters), list(losses)
    orders = np.array(list(permutations(range(n))))
    spelled = ["".join(filters[f] for f in order) for order in orders]
    failed = sum(F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters))
    counts = failures.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("documents"), *(F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in losses.items())
    )

    def audit(sets: pd.DataFrame) -> pd.DataFrame:  # at most one row for each set of filters
        change = np.zeros((1 + len(names), n, len(orders) + 1), np.int64)
        fails, alone = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for mask, *of in sets[["failed", "documents", *names]].itertuples(index=False):
            for step, low, high in removal_intervals(n, mask):
                change[:, step, low] += of
                change[:, step, high] -= of
            own = [f for f in range(n) if mask >> f & 1]
            fails[own] += of[0]
            if len(own) == 1:
                alone[own] = of[0]
        removed, *lost = change.cumsum(2)[:, :, :-1].transpose(0, 2, 1)  # rank by step
        shapley = np.bincount(orders.ravel(), removed.ravel(), n).astype(np.int64)
        columns = {
            "kept": sets["documents"].sum() - removed.cumsum(1), "removed": removed, "redundant": fails[orders] - removed,
            "unique_fails": alone[orders], **dict(zip(names, lost)), "shapley": shapley[orders],
        }
        steps = {"part": sets["part"].iloc[0], "filter_order": np.repeat(spelled, n), "step": np.tile(np.arange(1, n + 1), len(orders))}
        return pd.DataFrame(steps | {name: c.ravel() for name, c in columns.items()})

    measures = ["kept", "removed", "redundant", "unique_fails", *names, "shapley"]
    return counts.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"`{m}` long" for m in measures))
