"""Style comparison by the most frequent words.

How often a text uses words such as "the" or "of" depends on who wrote it more
than on what it is about. Shares of these marker words are standardised over
all documents, an author's profile is the mean over the author's documents,
and a document is closest to the author whose profile differs least from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.operators.frequency import term_frequency
from corpuslab.operators.ranking import top_with_ties
from corpuslab.session import cut_lineage

#: Distances that differ by no more than this are a tie.
TIE = 1e-9

#: Documents, and authors, that are compared in one task.
BLOCK = 2048


def marker_scores(counts: DataFrame, k: int = 150, doc: str = "work_id") -> DataFrame | None:
    """``doc, z``: for each document with words, its standardised share of each marker.

    ``counts`` has ``doc, word, n``. Markers are the ``k`` most frequent words,
    ties kept. Those with the same share in every document tell nothing and
    drop out; if no marker is left, the result is None.
    """
    top = top_with_ties(counts.groupBy("word").agg(F.sum("n").alias("n")), "n", k).select("word")
    shares = cut_lineage(term_frequency(counts, doc).join(top, "word").select(doc, "word", F.col("tf").alias("share")))
    docs = cut_lineage(counts.select(doc).distinct())
    n = docs.count()
    means = shares.groupBy("word").agg((F.sum("share") / n).alias("mean"), F.count("*").alias("users"), F.min("share").alias("least"), F.max("share").alias("most"))
    uneven = means.where((F.col("users") < n) | (F.col("least") < F.col("most"))).select("word", "mean", "users")
    squares = F.sum(F.pow(F.col("share") - F.col("mean"), 2)) + (n - F.col("users")) * F.pow("mean", 2)
    # One row for each marker: k, and those as frequent as the last of them.
    markers = shares.join(uneven, "word").groupBy("word", "mean", "users").agg(F.sqrt(squares / n).alias("sd")).orderBy("word").collect()
    if not markers:
        return None
    table = F.array(*(F.struct(F.lit(m["word"]).alias("word"), F.lit(m["mean"]).alias("mean"), F.lit(m["sd"]).alias("sd")) for m in markers))
    own = shares.groupBy(doc).agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("shares"))
    z = F.transform(table, lambda m: (F.coalesce(F.col("shares")[m["word"]], F.lit(0.0)) - m["mean"]) / m["sd"])
    return docs.join(own, doc, "left").select(doc, z.alias("z"))


def _blocks(df: DataFrame) -> int:
    return 1 + df.count() // BLOCK


def nearest_authors(scores: DataFrame, written: DataFrame, doc: str = "work_id") -> DataFrame:
    """``doc, author_id, nearest_author_id, distance``: the author whose other documents are most alike.

    ``scores`` comes from ``marker_scores``; ``written`` has ``doc,
    author_id``, at most one row for each document. The distance is the mean
    absolute difference to the mean of an author's documents, always without
    the one that is judged. Of several nearest authors the smallest id wins.
    Documents that no profile can be compared with have no row.

    Documents and authors meet in blocks, so a task holds a bounded number of
    both, and each block hands on its nearest author alone.
    """
    judged = cut_lineage(scores.join(written.where(F.col("author_id").isNotNull()), doc, "left").select(doc, "author_id", "z"))
    sums = judged.where(F.col("author_id").isNotNull()).select("author_id", F.posexplode("z")).groupBy("author_id", "pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("pos", "sum"))), lambda s: s["sum"])
    profiles = cut_lineage(sums.groupBy(F.col("author_id").alias("id")).agg(F.first("n").alias("n"), in_order.alias("sums")))
    many, more = _blocks(judged), _blocks(profiles)
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = judged.withColumn("a", block(doc, many)).withColumn("b", every(more))
    right = profiles.withColumn("d", block("id", more)).withColumn("c", every(many))

    def compare(works: pd.DataFrame, authors: pd.DataFrame) -> pd.DataFrame:
        if works.empty or authors.empty:
            return pd.DataFrame({"doc": works[doc][:0], "id": [], "distance": []})
        authors = authors.sort_values("id")
        ids, n, sums = authors["id"].to_numpy(), authors["n"].to_numpy(float), np.stack(authors["sums"])
        means, found = sums / n[:, None], []
        for key, own, z in zip(works[doc], works["author_id"], works["z"]):
            distance = np.abs(means - z).mean(1)
            for i in np.flatnonzero(ids == own):
                distance[i] = np.abs((sums[i] - z) / (n[i] - 1) - z).mean() if n[i] > 1 else np.inf
            # Ids ascend. Only an author nearer than all smaller ids can win here or against other blocks.
            near = np.flatnonzero(distance <= distance.min() + TIE)
            nearer = distance[near] < np.append(np.inf, np.minimum.accumulate(distance[near])[:-1])
            found += [(key, ids[i], distance[i]) for i in near[nearer] if np.isfinite(distance[i])]
        return pd.DataFrame(found, columns=["doc", "id", "distance"])

    kind = scores.schema[doc].dataType.simpleString()
    near = left.groupBy("a", "b").cogroup(right.groupBy("c", "d")).applyInPandas(compare, f"doc {kind}, id long, distance double")
    candidates = near.groupBy("doc").agg(F.min("distance").alias("least"), F.collect_list(F.struct("id", "distance")).alias("near"))
    winner = F.array_min(F.filter("near", lambda c: c["distance"] <= F.col("least") + TIE))
    nearest = candidates.select(F.col("doc").alias(doc), winner.alias("w")).select(doc, F.col("w.id").alias("nearest_author_id"), F.col("w.distance").alias("distance"))
    return nearest.join(judged.select(doc, "author_id"), doc).select(doc, "author_id", "nearest_author_id", "distance")
