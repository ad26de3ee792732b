"""Tokenizing, stop-word removal and word pairs.

Tokens are produced by a built-in generator (``posexplode`` over a regex
extraction) in the same stage as the scan. Stop words are removed with an
anti join against a lexicon whose size is checked before it is broadcast.

The token array is computed once per row. Generators use the ``_outer``
form followed by a null filter: for a plain generator the optimizer infers a
``size(array) > 0`` filter and pushes it below the projection, which would
inline (and so repeat) the regex extraction for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.text import word_tokens
from corpuslab.operators.ordering import sequence_number
from corpuslab.session import cut_lineage

# A lexicon at most this many words is shipped to every task.
BROADCAST_LEXICON_LIMIT = 1_000_000


def tokenize_words(lines: DataFrame, text: str = "text", keys: Sequence[str] | None = None) -> DataFrame:
    """One row per token: the key columns, ``pos`` (0-based within the row) and ``word``.

    Null, empty or punctuation-only text gives no rows.
    """
    if keys is None:
        keys = [c for c in lines.columns if c != text]
    return (
        lines.select(*keys, F.posexplode_outer(word_tokens(F.col(text))).alias("pos", "word"))
        .where(F.col("pos").isNotNull())
    )


def lexicon_for_join(lexicon: DataFrame, limit: int = BROADCAST_LEXICON_LIMIT) -> DataFrame:
    """The distinct lexicon words, with a broadcast hint only when the size is proven small."""
    words = lexicon.select("word").where(F.col("word").isNotNull()).distinct()
    if words.count() <= limit:
        return F.broadcast(words)
    return words


def remove_stop_words(
    tokens: DataFrame, lexicon: DataFrame, cols: Sequence[str] = ("word",)
) -> DataFrame:
    """Drop rows where any of ``cols`` equals a lexicon word exactly."""
    stop = lexicon_for_join(lexicon)
    out = tokens
    for c in cols:
        out = out.join(stop.withColumnRenamed("word", c), c, "left_anti")
    return out.select(*tokens.columns)


def tokenize_ngrams(lines: DataFrame, text: str = "text", keys: Sequence[str] | None = None) -> DataFrame:
    """Adjacent word pairs inside each row: ``pos`` of the first word, ``word1``, ``word2``.

    Pairs are formed from the row's token array with ``zip_with`` over two
    shifted slices, so no shuffle or window is needed and pairs never cross rows.
    """
    if keys is None:
        keys = [c for c in lines.columns if c != text]
    # The token array is its own column, so the pairing below reads it
    # instead of re-running the regex for each use.
    toks = F.col("_toks")
    pairs = F.zip_with(
        F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
        F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("word1"), b.alias("word2")),
    )
    return (
        lines.select(*keys, word_tokens(F.col(text)).alias("_toks"))
        .select(*keys, F.when(F.size(toks) >= 2, pairs).alias("_pairs"))
        .select(*keys, F.posexplode_outer("_pairs").alias("pos", "_pair"))
        .where(F.col("pos").isNotNull())
        .select(*keys, "pos", F.col("_pair.word1").alias("word1"), F.col("_pair.word2").alias("word2"))
    )


def next_token_pairs(
    tokens: DataFrame, by: Sequence[str], order: Sequence[str], word: str = "word"
) -> DataFrame:
    """Pair each token with the next token of its group in ``order``.

    Pairs cross rows within a group but never groups. ``order`` is the row
    order followed by the token position column, e.g. ``["line_no", "pos"]``.
    Output: ``by``, the order columns of ``word1``, ``word1`` and ``word2``.

    The tokens are read once: each text row's tokens are gathered into one
    ordered array (a row's tokens share its partition, so this needs no
    shuffle when the input is partitioned by row) and stored. Pairs inside a
    row come from that array. Only the last token of each row is joined to
    the first token of the next non-empty row, through a global numbering of
    rows, so a long group (one very large book) never lands in one task.
    """
    by = list(by)
    *row_order, pos = list(order)
    row_keys = by + row_order
    entry = F.struct(F.col(pos).alias("p"), F.col(word).alias("w"))
    rows = cut_lineage(
        tokens.groupBy(*row_keys).agg(F.sort_array(F.collect_list(entry)).alias("_toks"))
    )
    toks = F.col("_toks")
    shifted = F.greatest(F.size(toks) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(toks, 1, shifted),
        F.slice(toks, 2, shifted),
        lambda a, b: F.struct(a["p"].alias("p"), a["w"].alias("w1"), b["w"].alias("w2")),
    )
    inner = (
        rows.select(*row_keys, F.explode_outer(pairs).alias("_pair"))
        .where(F.col("_pair").isNotNull())
        .select(
            *row_keys,
            F.col("_pair.p").alias(pos),
            F.col("_pair.w1").alias("word1"),
            F.col("_pair.w2").alias("word2"),
        )
    )
    # One row per non-empty row of text: its first and last token.
    ends = rows.select(
        *row_keys,
        F.element_at(toks, 1)["w"].alias("_first"),
        F.element_at(toks, -1).alias("_last"),
    )
    # The next non-empty row is found by numbering rows globally and joining
    # number n to number n + 1, which stays distributed however long a group is.
    numbered = sequence_number(ends, row_keys, "_seq")
    nxt = numbered.select(
        *[F.col(c).alias(f"_next_{c}") for c in by],
        (F.col("_seq") - 1).alias("_seq"),
        F.col("_first").alias("word2"),
    )
    same_group = [F.col(c).eqNullSafe(F.col(f"_next_{c}")) for c in by]
    bridges = (
        numbered.join(nxt, "_seq")
        .where(F.lit(True) if not same_group else _all(same_group))
        .select(
            *row_keys,
            F.col("_last")["p"].alias(pos),
            F.col("_last")["w"].alias("word1"),
            "word2",
        )
    )
    return inner.unionByName(bridges)


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
