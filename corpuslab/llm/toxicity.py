"""Toxic documents: misspelled terms of abuse and the words around them.

The lexicon is a trie. Walking it together with Levenshtein automata of its
terms gives one table of transitions that accepts every word within a term's
number of allowed edits. All words of a batch step through that table at once;
most leave it after two or three letters.

A term in quotation marks, or near words that report or discuss speech, counts
as a quotation, otherwise as abuse. The lexicon is a list of common terms and
those that labelled documents add: words that are many times more frequent in
toxic ones. A logistic regression learned from the same documents weighs abuse,
misspelled abuse and quotation, for listed and for added terms.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm import labelled
from corpuslab.llm.text import LOWER, slices

#: Terms of abuse: English, German, French, Spanish.
TERMS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting", "imbecile", "dumbass", "bastard", "bitch", "asshole", "retard",
    "trottel", "abschaum", "arschloch", "vollidiot", "dummkopf", "versager",
    "connard", "salaud", "ordure", "abruti",
    "gilipollas", "cabron", "escoria", "pendejo",
)

#: Words that report or discuss what somebody else said.
REPORTED = re.compile(rb"\b(word|words|term|called|calls|calling|said|says|wrote|quote|quoted|insult|insults|slur|slang|wort|sagte|nannte|mot|terme|dit|palabra|dijo)\b", re.I)
QUOTES = re.compile('"|“|”|„|«|»'.encode())

#: Bytes looked at before and after a term.
NEAR = 48


def edits(term: str) -> int:
    """Edits allowed: short terms have too many innocent neighbours."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


#: Bytes of words: letters, digits and all bytes of letters outside ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Automaton:
    """All words within the allowed edits of a lexicon's terms, as one table.

    ``step[state, symbol]`` is the next state, 0 when no term can be reached
    any more. ``term`` and ``distance`` tell what a word that ends in a state is:
    the nearest term, -1 for none.
    """

    def __init__(self, terms: tuple[str, ...]):
        letters = sorted({c for t in terms for c in t.encode()})
        self.symbol = np.zeros(256, np.int64)
        self.symbol[letters] = np.arange(1, len(letters) + 1)
        self.symbol = self.symbol[LOWER]
        trie: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        budget = [0]  # the most edits of any term below a node
        for n, term in enumerate(terms):
            at = 0
            budget[0] = max(budget[0], edits(term))
            for c in term.encode():
                if c not in trie[at]:
                    trie[at][c] = len(trie)
                    trie.append({})
                    budget.append(0)
                at = trie[at][c]
                budget[at] = max(budget[at], edits(term))
            ends[at] = n

        def closed(pairs: dict[int, int]) -> frozenset:
            """With what leaving out letters of a term reaches; the fewest edits for each node."""
            todo = list(pairs.items())
            while todo:
                node, e = todo.pop()
                for nxt in trie[node].values():
                    if e + 1 <= budget[nxt] and e + 1 < pairs.get(nxt, 99):
                        pairs[nxt] = e + 1
                        todo.append((nxt, e + 1))
            return frozenset(pairs.items())

        def after(state: frozenset, letter: int | None) -> frozenset:
            out: dict[int, int] = {}
            for node, e in state:
                if e + 1 <= budget[node]:
                    out[node] = min(out.get(node, 99), e + 1)  # a letter too many
                for c, nxt in trie[node].items():
                    cost = e + (c != letter)
                    if cost <= budget[nxt]:
                        out[nxt] = min(out.get(nxt, 99), cost)
            return closed(out)

        start = closed({0: 0})
        states, rows = {frozenset(): 0, start: 1}, [[0] * (len(letters) + 1)]
        todo = [start]
        while todo:
            state = todo.pop(0)
            row = []
            for letter in (None, *letters):
                nxt = after(state, letter)
                if nxt not in states:
                    states[nxt] = len(states)
                    todo.append(nxt)
                row.append(states[nxt])
            rows.append(row)
        self.step = np.array(rows, np.int64)
        best = [min(((e, ends[n]) for n, e in s if n in ends and e <= edits(terms[ends[n]])), default=(0, -1)) for s in states]
        self.distance, self.term = (np.array(x) for x in zip(*best))

    def find(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, term and distance of each word that is near a term."""
        inside = WORD[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = bounds[:-1][bounds[:-1] < bounds[1:]]
        first[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        stop = np.append(~inside, True)  # where a word can't go on
        stop[cuts] = True
        at, state, begun = starts + 1, self.step[1, self.symbol[data[starts]]], starts
        found = []
        while len(at):
            live = state > 0
            at, state, begun = at[live], state[live], begun[live]
            ended = stop[at]
            hit = ended & (self.term[state] >= 0)
            found.append(np.stack([begun[hit], at[hit], self.term[state[hit]], self.distance[state[hit]]]))
            at, state, begun = at[~ended], state[~ended], begun[~ended]
            state = self.step[state, self.symbol[data[at]]]
            at = at + 1
        return tuple(np.concatenate(found, 1)) if found else tuple(np.zeros((4, 0), np.int64))


@lru_cache(maxsize=4)
def automaton(terms: tuple[str, ...]) -> Automaton:
    return Automaton(terms)


def quoted(text: bytes, start: int, end: int) -> bool:
    """Whether a term stands in quotation marks or near words that report speech."""
    before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
    marks = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None
    return marks or REPORTED.search(before) is not None


def measure(data: np.ndarray, bounds: np.ndarray, terms: tuple[str, ...] = TERMS) -> np.ndarray:
    """For listed and for added terms: abuse, misspelled abuse, quotations, and different terms of abuse."""
    n = len(bounds) - 1
    starts, ends, term, distance = automaton(terms).find(data, bounds)
    doc = np.searchsorted(bounds, starts, "right") - 1
    low = np.maximum(bounds[doc], starts - NEAR)
    high = np.minimum(bounds[doc + 1], ends + NEAR)
    said = np.array([quoted(data[a:b].tobytes(), s - a, e - a) for a, b, s, e in zip(low.tolist(), high.tolist(), starts.tolist(), ends.tolist())], bool)
    columns = []
    for own in (term < len(TERMS), term >= len(TERMS)):
        for rows in (own & ~said & (distance == 0), own & ~said & (distance > 0), own & said):
            count = np.bincount(doc[rows], minlength=n)
            columns += [count > 0, np.log1p(count)]
        once = np.unique(doc[own & ~said & (distance == 0)] * len(terms) + term[own & ~said & (distance == 0)])
        columns.append(np.log1p(np.bincount(once // len(terms), minlength=n)))
    return np.stack(columns, 1).astype(float)


#: Terms that labelled documents may add; how many toxic texts must have one, and how many times its share of the others.
ADDED, SUPPORT, TIMES = 150, 3, 15


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different words of four letters or more, and a number made from the longest."""
    for part in slices(batches, 1):
        found = [sorted(set(re.findall(r"[^\W\d_]{4,}", (t or "").lower()))) for t in part.column(1).to_pylist()]
        copies = [crc32(max(f, key=len, default="").encode()) for f in found]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(copies, pa.int64()), pa.array(found, pa.list_(pa.string()))], ["label", "copy", "words"])


def added_terms(rows: DataFrame) -> tuple[str, ...]:
    """Words that set a sample's toxic texts apart, the most frequent first.

    Texts that share their longest word are taken for copies and count once.
    """
    toxic = F.col("label") == 1
    counts = (
        rows.mapInArrow(_words, "label int, copy long, words array<string>")
        .select("label", "copy", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.countDistinct(F.when(toxic, F.col("copy"))).alias("a"), F.countDistinct(F.when(~toxic, F.col("copy"))).alias("b"))
    )
    sizes = rows.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    frequent = counts.filter((F.col("a") >= SUPPORT) & ((F.col("a") + 0.5) / (sizes[0] + 1) >= TIMES * (F.col("b") + 0.5) / (sizes[1] + 1)))
    return tuple(r["word"] for r in frequent.orderBy(F.desc("a"), "word").limit(ADDED).collect() if r["word"] not in TERMS)


class Logistic:
    """Logistic regression fitted by Newton steps; without both labels it gives about the share of label 1, and a tenth without any.

    Where few texts have a term, a whole step can go far past the best weights,
    and the next ones farther still. So a step is halved until it is no loss.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30):
        self.weights, self.bias = None, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 4.5)))
        if len(set(y.tolist())) < 2:
            return
        z = np.column_stack([x, np.ones(len(x))])
        w, penalty = np.append(np.zeros(x.shape[1]), self.bias), np.append(np.full(x.shape[1], ridge), 1e-6)

        def loss(w: np.ndarray) -> float:
            return np.logaddexp(0, z @ w).sum() - y @ (z @ w) + penalty @ w**2 / 2

        for _ in range(steps):
            p = _sigmoid(z @ w)
            change = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), z.T @ (y - p) - penalty * w)
            while np.abs(change).max() >= 1e-8 and loss(w + change) > loss(w):
                change = change / 2
            w = w + change
            if np.abs(change).max() < 1e-8:
                break
        self.weights, self.bias = w[:-1], float(w[-1])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(x @ self.weights + self.bias if self.weights is not None else np.full(len(x), self.bias))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class Model:
    """Measures texts with one lexicon and scores them."""

    measure: Callable[[np.ndarray, np.ndarray], np.ndarray]
    score: Logistic


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column, *, label: str = "toxic", most: int = labelled.SAMPLE) -> Model:
    """Added terms and weights, from at most ``most`` labelled documents for which ``learn_from`` holds."""
    rows = labelled.sample(docs, labels, label, learn_from, most=most).persist()
    measuring = partial(measure, terms=TERMS + added_terms(rows))
    score = Logistic(*labelled.measured(rows, measuring))
    rows.unpersist()
    return Model(measuring, score)


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text; null and empty texts score as texts without a term."""
    return labelled.score(docs, model.measure, model.score)


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return labelled.keep_below(docs, model.measure, model.score, threshold)
