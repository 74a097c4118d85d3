"""Removing passages of words that occurred earlier in the corpus, by compressed text indexes.

Every word covered by a window of 20 consecutive words whose sequence also starts
earlier (smaller document id, or same document and smaller start) is removed. Windows
are judged on the texts as given and never cross documents.

The corpus is divided into shards by content, so that equal windows always fall into one
shard (see ``repeats``). Each shard gets an FM-index, a Burrows-Wheeler transform in a
wavelet matrix, and the windows are searched in it backwards, word by word. The earliest
text in a window's suffix range tells whether the window is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import repeats
from furrow.llm.fm_index import FMIndex, matches
from furrow.llm.stretches import word_grams
from furrow.llm.texts import batch, encoded, table, word_hashes, words

_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                   ("kept", pa.string())])
_KEPT_DDL = ("doc_id long, n_words long, n_removed long, "
             "removed array<struct<start: long, end: long>>, kept string")


class Words:
    """A text as its words, with their hashes."""

    gram = 3

    def __init__(self, width: int):
        self.width = width

    def load(self, text: bytes) -> tuple[list[bytes], np.ndarray]:
        own = words(text)
        return own, word_hashes(own)

    def grams(self, tokens) -> np.ndarray:
        return word_grams(tokens[1], self.gram)

    def key(self, tokens, first: int, end: int) -> bytes:
        return tokens[1][first:end].tobytes()

    def content(self, tokens, first: int, end: int) -> bytes:
        return b" ".join(tokens[0][first:end])


def searched_index(width: int) -> repeats.Index:
    """Which windows of ``width`` words occur earlier among the given stretches."""
    def index(tokens: list[bytes], windows: np.ndarray, rank: np.ndarray) -> np.ndarray:
        split = [t.split(b" ") for t in tokens]
        ids: dict[bytes, int] = {w: i for i, w in enumerate(set().union(*split), 1)}
        # 0 stands between stretches; no window holds it.
        text = np.fromiter((i for s in split for i in (*map(ids.__getitem__, s), 0)), np.int64)
        size = windows + width
        own = np.repeat(np.arange(len(size)), windows)
        place = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
        ends = (np.cumsum(size) - size)[own] + place + width
        shard = FMIndex(text, len(ids) + 1, width)
        found, low, high = matches(shard, text, ends, width)
        repeated = np.zeros(len(own), bool)
        if len(found):
            # Order of every text position in the corpus, by stretch and place in it.
            stretch = np.repeat(np.arange(len(size)), size)
            order = rank[stretch] << 32 | np.arange(len(text))
            by_suffix = np.append(order[shard.suffixes], 0)
            low, which, = np.unique(low, return_inverse=True)
            ranges = np.stack((low, low), 1)
            ranges[which, 1] = high
            earliest = np.minimum.reduceat(by_suffix, ranges.ravel())[::2]
            repeated[found] = earliest[which] < order[ends[found] - width]
        return repeated
    return index


def _kept(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts = [words(t) for t in rows.column("text").to_pylist()]
        removed = [[(a, min(b, len(t))) for a, b in own if a < len(t)]
                   for t, own in zip(texts, repeats.covered(rows.column("spans"), width))]
        kept = []
        for text, own in zip(texts, removed):
            edges = [0, *(x for ab in own for x in ab), len(text)]
            kept.append([w for a, b in zip(edges[::2], edges[1::2]) for w in text[a:b]])
        yield batch(_KEPT, doc_id=rows.column("doc_id"), n_words=[len(t) for t in texts],
                    n_removed=[len(t) - len(k) for t, k in zip(texts, kept)],
                    removed=[[{"start": a, "end": b} for a, b in own] for own in removed],
                    kept=pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string()))


def remove_repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """Each document without the words that windows of ``width`` words repeat from earlier.

    Returns doc_id, n_words, n_removed, the removed word ranges and the kept words joined
    by single spaces. A null text has no words, texts with fewer words than ``width`` are
    kept, an empty table gives an empty result, further columns are ignored, and rows
    without an id are returned whole.
    """
    unit, texts = Words(width), encoded(docs)
    found = repeats.sieve(texts, unit, "repeated-words")
    compared = repeats.compare(texts, found, unit, searched_index(width))
    return repeats.with_spans(texts, found, compared).select("doc_id", "text", "spans").mapInArrow(
        lambda batches: _kept(width, batches), _KEPT_DDL)


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removal of repeated passages keeps of every document, as counts and a digest."""
    return remove_repeated_words(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
