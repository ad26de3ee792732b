"""Token counts and token ids of whole texts, with the vocabulary file of a public tokenizer.

Counting cuts texts at white space, where no token can cross, and sends each new
piece to the tokenizer once, as most words of a corpus repeat; a bounded table
remembers the pieces seen. So no long text is encoded in one call.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.text import slices, text_bytes

#: Pieces remembered by one worker process.
REMEMBERED = 400_000

_LOADED: dict = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer as JSON text, read once where the job is started."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _once(kind, definition: str):
    """One encoder for each kind and definition in a worker process, with what it remembers."""
    key = (kind, hash(definition))
    if key not in _LOADED:
        _LOADED[key] = kind(definition)
    return _LOADED[key]


class _Lengths:
    """Numbers of tokens, for tokenizers that drop white space."""

    def __init__(self, definition: str):
        self.tokenizer, self.known = _tokenizer(definition), {}

    def __call__(self, texts: list[bytes]) -> list[int]:
        pieces = [t.split() for t in texts]
        if len(self.known) > REMEMBERED:  # the common words are among those met first
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        new = list(set().union(*pieces).difference(self.known))
        for i in range(0, len(new), 4096):
            part = new[i : i + 4096]
            found = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, found)))
        return [sum(map(self.known.__getitem__, p)) for p in pieces]


def token_counts(docs: DataFrame, definition: str, *, key: str = "doc_id", text: str = "text", limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``definition`` is a tokenizer whose pre-tokenizer drops white space. One
    row is returned for each input row, repeated and null keys included. A
    null text counts as empty: 0 bytes, 0 tokens.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _once(_Lengths, definition)
        for part in slices(batches, 1):
            data, bounds = text_bytes(part.column(1))
            raw = data.tobytes()
            n = lengths([raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds)), pa.array(n, pa.int64())], ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


#: How byte-level tokenizers of this family split a text before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones as they are, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelIds:
    """Token ids of whole texts, for byte-level tokenizers.

    Bytes are merged by the vocabulary's ranks, which gives the same ids as
    the full tokenizer in a fifth of the time. A text that holds a special
    token's string goes to the full tokenizer, which treats it as its default is.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding

        self.tokenizer = _tokenizer(definition)
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in json.loads(definition)["model"]["vocab"].items() if t not in added}
        self.special = [t.encode() for t in added]
        self.encoding = Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: bytes) -> np.ndarray:
        decoded = text.decode("utf-8", "replace")
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(decoded, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(decoded, disallowed_special=())


def byte_level_ids(definition: str) -> ByteLevelIds:
    return _once(ByteLevelIds, definition)
