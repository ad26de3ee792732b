"""Vector bin packing: training sequences of bounded length from tokenised documents.

Every piece of text is an item with three sizes: tokens, segments (one) and
tokens that bear loss. A sequence is a bin with a limit for each. An item goes
to the open bin where the dot product of its sizes and what the bin has left
is largest, both as shares of the limits, so an item that is large in one size
meets a bin with much of that size left.

Documents may be cut. One longer than a sequence fills whole sequences first.
An item that fits nowhere while all bins are open fills up the fullest of them
and goes on with its rest. A sequence whose length is a power of two needs no
padding, so one that is closed early is handed out in parts of such lengths:
nothing is padded.

Each task packs its own rows as they stream by and keeps a fixed number of
open bins, so no row is shuffled and memory doesn't grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.text import slices, text_bytes
from corpuslab.llm.tokens import byte_level_ids


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; ``open_bins`` sequences are filled side by side."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024
    open_bins: int = 48


class _Packer:
    """Fills sequences; ``rows`` gets (document, first token, length, sequence, offset)."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id, self.rows = limits, first_id, []
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.left = np.tile(self.most, (limits.open_bins, 1))
        self.bins: list[list] = [[] for _ in range(limits.open_bins)]

    def add(self, doc, loss: np.ndarray) -> None:
        """Place one document; ``loss`` has, before each token and at the end, the loss-bearing tokens so far."""
        at, end = 0, len(loss) - 1
        while at < end:
            rest = np.array([end - at, 1, loss[end] - loss[at]], float)
            if rest[0] >= self.limits.tokens and loss[at + self.limits.tokens] - loss[at] <= self.limits.loss_tokens:
                self._hand_out([(doc, at, self.limits.tokens)])
                at += self.limits.tokens
                continue
            fits = (self.left >= rest).all(1)
            if fits.any():
                score = np.where(fits, (self.left / self.most) @ (rest / self.most), -1.0)
                b, n = int(score.argmax()), end - at
            else:
                b = int(self.left[:, 0].argmin())
                room = int(np.searchsorted(loss, loss[at] + self.left[b, 2], "right")) - 1 - at
                n = min(int(self.left[b, 0]), room, end - at)
            if n:
                self.bins[b].append((doc, at, n))
                self.left[b] -= (n, 1, loss[at + n] - loss[at])
                at += n
            if not n or self.left[b].min() < 1:
                self._close(b)

    def _close(self, b: int) -> None:
        self._hand_out(self.bins[b])
        self.bins[b], self.left[b] = [], self.most

    def finish(self) -> None:
        """Close what is open, joining short sequences while the limits allow it."""
        order = sorted((b for b in range(len(self.bins)) if self.bins[b]), key=lambda b: self.left[b, 0])
        pieces = [(p, (self.most - self.left[b])[2] / (self.most - self.left[b])[0]) for b in order for p in self.bins[b]]
        now, room = [], self.most.copy()
        for (doc, at, n), share in pieces:
            while n:
                fit = int(min(n, room[0], room[2] // share if share else n))
                if fit < 1 or room[1] < 1:
                    self._hand_out(now)
                    now, room = [], self.most.copy()
                    continue
                now.append((doc, at, fit))
                room -= (fit, 1, fit * share)
                at, n = at + fit, n - fit
        self._hand_out(now)
        self.bins = [[] for _ in self.bins]

    def _hand_out(self, pieces: list) -> None:
        """Give the pieces sequence ids and offsets, in parts whose lengths need no padding."""
        left, pieces = sum(n for _, _, n in pieces), pieces[::-1]
        while left:
            size = self.limits.tokens if left >= self.limits.tokens else 1 << (left.bit_length() - 1)
            offset = 0
            while offset < size:
                doc, at, n = pieces.pop()
                take = min(n, size - offset)
                self.rows.append((doc, at, take, self.next_id, offset))
                if take < n:
                    pieces.append((doc, at + take, n - take))
                offset += take
            self.next_id += 1
            left -= size


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, definition: str, *, key: str = "doc_id", text: str = "text", end_id: int = 0, limits: Limits = Limits()) -> DataFrame:
    """Cut and pack whole texts into sequences; one row for each piece.

    A document is its text's ids and then ``end_id``; a null or empty text is
    that one id. All its tokens bear loss. ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` its place in the document
    and ``offset`` its place in the sequence. Rows are packed one by one:
    repeated and null keys stay as they are. No rows give no pieces.
    """
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_ids(definition)
        packer = _Packer(limits, (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40)
        waiting: dict[int, list] = {}  # documents with tokens in open sequences: key, ids, tokens not handed out
        seen, key_type = 0, None

        def handed_out() -> Iterator[pa.RecordBatch]:
            for i in range(0, len(packer.rows), 4096):
                rows = packer.rows[i : i + 4096]
                columns = list(zip(*rows))
                docs_of = [waiting[d] for d in columns[0]]
                ids = [d[1][at : at + n].tobytes() for d, (_, at, n, _, _) in zip(docs_of, rows)]
                keys, sizes = [d[0] for d in docs_of], [len(d[1]) for d in docs_of]
                for d, _, n, _, _ in rows:
                    waiting[d][2] -= n
                    if not waiting[d][2]:
                        del waiting[d]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, key_type), *(pa.array(columns[c], pa.int64()) for c in (1, 2)), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), *(pa.array(columns[c], pa.int64()) for c in (3, 4))],
                    ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            packer.rows.clear()

        for part in slices(batches, 1):
            key_type = part.column(0).type
            data, bounds = text_bytes(part.column(1))
            raw = data.tobytes()
            for own, a, b in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                ids = np.append(encode(raw[a:b]), np.uint32(end_id)).astype("<u4")
                waiting[seen] = [own, ids, len(ids)]
                packer.add(seen, np.arange(len(ids) + 1))
                seen += 1
            yield from handed_out()
        packer.finish()
        yield from handed_out()

    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack, f"key {kind}, {PIECES}")
    return packed.withColumnRenamed("key", key)
