"""Removing long byte strings that occurred earlier in the corpus, by a suffix-array search.

Exact substring de-duplication: every byte covered by a 100-byte string that also starts
earlier (smaller document id, or same document and smaller start) is removed. Strings
are judged on the texts as given and never cross documents.

The suffixes are ranked by prefix doubling: positions get the rank of their first 8
bytes, then pairs of ranks at growing offsets give the ranks for 16, 32, 64 and finally
100 bytes. A position leaves as soon as its rank is unique. Spark brings together only
positions that can match at all: those of stretches with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import repeats
from furrow.llm.stretches import byte_grams
from furrow.llm.texts import batch, encoded, table

_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                   ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   ("kept", pa.binary())])
_KEPT_DDL = ("doc_id long, n_bytes long, n_removed long, "
             "removed array<struct<start: long, end: long>>, kept binary")


class Bytes:
    """A text as its UTF-8 bytes."""

    gram = 16

    def __init__(self, width: int):
        self.width = width

    def load(self, text: bytes) -> bytes:
        return text

    def grams(self, text: bytes) -> np.ndarray:
        return byte_grams(text)

    def content(self, text: bytes, first: int, end: int) -> bytes:
        return text[first:end]

    key = content


def _rerank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the keys, and which keys occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.empty(len(keys), np.uint64)
    rank[order] = np.cumsum(new).astype(np.uint64)
    alone = new & np.append(new[1:], True)
    shared = np.empty(len(keys), bool)
    shared[order] = ~alone
    return rank, shared


def doubling_index(width: int) -> repeats.Index:
    """Which windows of ``width`` bytes occur earlier among the given stretches."""
    def index(tokens: list[bytes], windows: np.ndarray, rank: np.ndarray) -> np.ndarray:
        text = b"".join(tokens)
        size = windows + width - 1
        begin = np.cumsum(size) - size
        own = np.repeat(np.arange(len(size)), windows)
        window = begin[own] + np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
        # alive: positions whose string of the current length occurs more than once. Ranks
        # of strings crossing into the next stretch are never used by a window.
        length = min(8, width)
        alive = np.arange(len(text) - length + 1)
        keys = np.ndarray((len(alive),), "<u8", text, strides=(1,)) if length == 8 else \
            sum(np.frombuffer(text, np.uint8)[k:len(text) - length + 1 + k].astype(np.uint64) << np.uint64(8 * k)
                for k in range(length))
        ranks = np.zeros(len(text), np.uint64)  # 0: no rank, the string is unique
        while True:
            got, shared = _rerank(keys)
            ranks[:] = 0
            alive = alive[shared]
            ranks[alive] = got[shared]
            if length == width:
                break
            step = min(length, width - length)
            alive = alive[alive + step < len(text)]
            alive = alive[ranks[alive + step] > 0]
            keys = ranks[alive] << np.uint64(32) | ranks[alive + step]
            length += step
        found = np.flatnonzero(ranks[window])
        repeated = np.zeros(len(window), bool)
        order = found[np.lexsort((window[found], rank[own[found]], ranks[window[found]]))]
        name = ranks[window[order]]
        repeated[order[1:]] = name[1:] == name[:-1]
        return repeated
    return index


def _kept(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts = rows.column("text").to_pylist()
        removed = [[(a, min(b, len(t))) for a, b in own if a < len(t)]
                   for t, own in zip(texts, repeats.covered(rows.column("spans"), width))]
        kept = []
        for text, own in zip(texts, removed):
            edges = [0, *(x for ab in own for x in ab), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield batch(_KEPT, doc_id=rows.column("doc_id"), n_bytes=[len(t) for t in texts],
                    n_removed=[len(t) - len(k) for t, k in zip(texts, kept)],
                    removed=[[{"start": a, "end": b} for a, b in own] for own in removed], kept=kept)


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Each document without the bytes that strings of ``width`` bytes repeat from earlier.

    Returns doc_id, n_bytes, n_removed, the removed byte ranges and the kept bytes. Cutting
    may part a UTF-8 character, so the kept text is binary. A null text is empty, texts
    shorter than ``width`` are kept, an empty table gives an empty result, further columns
    are ignored, and rows without an id are returned whole.
    """
    unit, texts = Bytes(width), encoded(docs)
    found = repeats.sieve(texts, unit, "repeated-bytes")
    compared = repeats.compare(texts, found, unit, doubling_index(width))
    return repeats.with_spans(texts, found, compared).select("doc_id", "text", "spans").mapInArrow(
        lambda batches: _kept(width, batches), _KEPT_DDL)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What exact substring de-duplication keeps of every document, as counts and a digest."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
