"""Finding every window that also starts earlier in the corpus, without pairing texts.

Shared by the byte and the word operator, in three steps:

1. ``sieve`` cuts each text into content-chosen stretches (see ``stretches``) and
   shuffles one row per stretch, after dropping repeats inside each Arrow batch. A
   stretch whose whole content occurs earlier is repeated throughout. A stretch whose
   anchor also occurs with other content may share some of its windows: it stays *open*.
   All others hold no repeat.
2. ``compare`` brings the open stretches of one anchor together, each content once, and
   lets the operator's own index decide which of their windows occur earlier. An anchor
   with more text than one task should hold, such as a line that many documents share, is
   dealt out window by window instead: Spark sorts the windows by content and place, and
   all but the first of each content are repeats.
3. ``with_spans`` gives every document its repeated windows.

Earlier means a smaller document id, or the same document and a smaller start. Rows
without an id are compared with nothing. Rows sharing id and text count as one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.stretches import cut
from furrow.llm.texts import batch, saved, whole_groups

# Tokens of open stretches under one anchor that one task compares. Larger groups are dealt out by window.
GROUP_TOKENS = 1 << 20
# Bytes of open stretches that are compared at once, anchors kept whole. Sorting and looking up
# positions is fastest while they fit in a core's own cache.
COMPARED_BYTES = 1 << 18
# Windows dealt out at once, which bounds memory on long texts.
BLOCK = 1 << 20

_STRETCH = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()),
                      ("anchor", pa.int64()), ("body", pa.int64())])
_OPEN = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                   ("windows", pa.int64()), ("body", pa.int64()), ("tokens", pa.binary())])
_SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64())])
_DDL = {"anchor": "anchor long", "doc_id": "doc_id long", "start": "start long",
        "windows": "windows long", "body": "body long", "tokens": "tokens binary"}


class Unit(Protocol):
    """How a text is read as tokens."""

    width: int  # tokens in a window
    gram: int  # tokens in an anchor

    def load(self, text: bytes): """The tokens of a text."""
    def grams(self, tokens) -> np.ndarray: """Hash of ``gram`` tokens from every position."""
    def key(self, tokens, first: int, end: int) -> bytes: """Bytes that tell tokens first to end from others."""
    def content(self, tokens, first: int, end: int) -> bytes: """Tokens first to end themselves."""


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(_DDL[name] for name in schema.names)


def _cut(unit: Unit, text: bytes):
    tokens = unit.load(text)
    return cut(unit.grams(tokens), lambda a, b: unit.key(tokens, a, b), unit.width, unit.gram)


def _stretches(unit: Unit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each batch: first copies with their anchor, later copies without."""
    for rows in batches:
        found = [_cut(unit, text) for text in rows.column("text").to_pylist()]
        if not found:
            continue
        doc = np.repeat(rows.column("doc_id").to_numpy(), [len(f[0]) for f in found])
        start, count, anchor, body = (np.concatenate(p) for p in zip(*found))
        if not len(doc):
            continue
        for columns in _first_copies(doc, start, count, anchor, body):
            yield batch(_STRETCH, **columns)


def _again(doc: np.ndarray, start: np.ndarray, anchor: np.ndarray, body: np.ndarray):
    """Which rows repeat an earlier one, and the first row of each content.

    Rows are ordered by content and place. A row that stands there twice is no repeat of itself.
    """
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (body[1:] != body[:-1]))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[first]) | (start != start[first]), first


def _first_copies(*columns: np.ndarray) -> Iterator[dict]:
    """Columns of the first copies with their anchor, then of the spans of later copies without."""
    doc, start, count, anchor, body = columns
    order = np.lexsort((start, doc, body, anchor))
    doc, start, count, anchor, body = (a[order] for a in columns)
    again, _ = _again(doc, start, anchor, body)
    yield dict(doc_id=doc[~again], start=start[~again], windows=count[~again], anchor=anchor[~again], body=body[~again])
    if again.any():
        spans = runs(doc[again], start[again], count[again])
        none = pa.nulls(len(spans[0]), pa.int64())
        yield dict(zip(_SPAN.names, spans), anchor=none, body=none)


def runs(doc: np.ndarray, start: np.ndarray, windows: np.ndarray):
    """Spans of windows, with those that touch inside a document made one."""
    order = np.lexsort((start, doc))
    doc, start, windows = doc[order], start[order], windows[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > (start + windows)[:-1])))
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], start[last] + windows[last] - start[first]


def sieve(texts: DataFrame, unit: Unit, name: str) -> DataFrame:
    """Spans of repeated windows (``anchor`` null) and open stretches (``anchor`` set).

    ``texts`` has doc_id and the text's bytes. A passage standing in a third of all texts
    reaches the shuffle as one row per different stretch and Arrow batch. Open stretches are
    ``large`` if those of their anchor are too much for one task.
    """
    rows = texts.where(F.col("doc_id").isNotNull()).mapInArrow(
        lambda batches: _stretches(unit, batches), _ddl(_STRETCH))
    same = Window.partitionBy("key", "body").orderBy("doc_id", "start")
    group = Window.partitionBy("key")
    not_first = [F.first(c).over(same) != F.col(c) for c in ("doc_id", "start")]
    # Rows without a body are the later copies of a batch. All others have their anchor as the key.
    marked = (rows.withColumn("key", F.coalesce("anchor", F.xxhash64("doc_id", "start"))).drop("anchor")
              .repartition("key")
              .withColumn("later", F.col("body").isNull() | not_first[0] | not_first[1])
              .withColumns({"mixed": F.min("body").over(group) != F.max("body").over(group),
                            "large": F.sum(F.when(~F.col("later"), F.col("windows") + unit.width - 1)).over(group)
                            > GROUP_TOKENS}))
    return saved(marked.where("later or mixed").select(
        "doc_id", "start", "windows", F.when(~F.col("later"), F.col("key")).alias("anchor"), "large"), name)


def _single(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, digests: list[bytes]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the given stretches, with its digest in ``anchor`` and ``body``."""
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    anchor, body = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    for columns in _first_copies(np.repeat(doc, windows), np.repeat(start, windows) + place,
                                 np.ones(len(place), np.int64), anchor, body):
        yield batch(_OPEN, tokens=pa.nulls(len(columns["doc_id"]), pa.binary()), **columns)


def _open(unit: Unit, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each document's open stretches, and the single windows of those in large groups."""
    for rows in batches:
        spans = rows.column("spans")
        flat = spans.flatten()
        anchor, start, windows, large = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(4))
        size = np.diff(spans.offsets.to_numpy())
        doc = np.repeat(rows.column("doc_id").to_numpy(), size)
        out, which, digests, held, at = [], [], [], 0, 0
        for text, n in zip(rows.column("text").to_pylist(), size.tolist()):
            tokens = unit.load(text)
            own = (x[at:at + n].tolist() for x in (start, windows, large))
            for k, (a, w, dealt) in enumerate(zip(*own), at):
                if not dealt:
                    out.append(unit.content(tokens, a, a + w + unit.width - 1))
                    continue
                which.append(k)
                digests.append(b"".join(xxhash.xxh3_128_digest(unit.key(tokens, i, i + unit.width))
                                        for i in range(a, a + w)))
                held += w
                if held >= BLOCK:
                    yield from _single(doc[which], start[which], windows[which], digests)
                    which, digests, held = [], [], 0
            at += n
        if which:
            yield from _single(doc[which], start[which], windows[which], digests)
        yield batch(_OPEN, anchor=anchor[~large], doc_id=doc[~large], start=start[~large], windows=windows[~large],
                    body=pa.nulls(len(out), pa.int64()), tokens=out)


Index = Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]


def _compared(index: Index, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of rows ordered by content and place, single windows before stretches."""
    first = np.zeros((4, 0), np.int64)  # of the last content so far
    stretches: Iterator[pa.RecordBatch] = iter(())
    for rows in batches:
        single, known = (rows.column(n).null_count for n in ("tokens", "anchor"))
        if known:
            yield rows.slice(0, known).select(_SPAN.names)
        if single > known:
            part = rows.slice(known, single - known)
            place = np.hstack((first, [part.column(n).to_numpy() for n in ("doc_id", "start", "anchor", "body")]))
            again, firsts = _again(*place)
            first = place[:, firsts[-1:]]
            if again.any():
                yield batch(_SPAN, **dict(zip(_SPAN.names, runs(*place[:2, again], np.ones(again.sum(), np.int64)))))
        if single < rows.num_rows:
            stretches = chain([rows.slice(single)], batches)
            break
    for rows in whole_groups(stretches, "anchor", COMPARED_BYTES):
        # A row of the table that stands there twice is one text, not a repeat of itself.
        each = {(d, s, t): w for d, s, w, t in zip(*(rows.column(n).to_pylist() for n in (*_SPAN.names, "tokens")))}
        doc, start = (np.array([k[i] for k in each], np.int64) for i in (0, 1))
        windows = np.array(list(each.values()), np.int64)
        rank = np.empty(len(doc), np.int64)
        rank[np.lexsort((start, doc))] = np.arange(len(doc))
        repeated = index([k[2] for k in each], windows, rank)
        own = np.repeat(np.arange(len(doc)), windows)
        place = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
        hit = np.flatnonzero(repeated)
        if len(hit):
            spans = runs(doc[own[hit]], start[own[hit]] + place[hit], np.ones(len(hit), np.int64))
            yield batch(_SPAN, **dict(zip(_SPAN.names, spans)))


def compare(texts: DataFrame, found: DataFrame, unit: Unit, index: Index) -> DataFrame:
    """Repeated windows of the open stretches.

    ``index(tokens, windows, rank)`` gets stretches of the same anchors, the number of
    windows of each and their order in the corpus, and returns for every window of every
    stretch whether it also occurs in a stretch of lower rank, or earlier in its own.
    """
    spans = found.where(F.col("anchor").isNotNull()).groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "large")).alias("spans"))
    return (texts.join(spans, "doc_id").select("doc_id", "text", "spans")
            .mapInArrow(lambda batches: _open(unit, batches), _ddl(_OPEN))
            .repartition(F.coalesce("anchor", F.xxhash64("doc_id", "start")))
            .sortWithinPartitions(F.col("tokens").isNotNull(), "anchor", "body", "doc_id", "start")
            .mapInArrow(lambda batches: _compared(index, batches), _ddl(_SPAN)))


def with_spans(texts: DataFrame, found: DataFrame, compared: DataFrame) -> DataFrame:
    """Every text with the spans of its repeated windows; null where it has none."""
    spans = (found.where(F.col("anchor").isNull()).select(*_SPAN.names).unionByName(compared)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    return texts.join(spans, "doc_id", "left")


def covered(spans: pa.Array, width: int) -> list[list[tuple[int, int]]]:
    """For each text the maximal runs of tokens that its repeated windows cover."""
    flat = spans.flatten()
    start, windows = flat.field(0).to_numpy(), flat.field(1).to_numpy()
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
    order = np.lexsort((start, text))
    text, start, end = text[order], start[order], (start + windows + width - 1)[order]
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(spans))]
    for t, a, b in zip(text.tolist(), start.tolist(), end.tolist()):
        own = out[t]
        if own and a <= own[-1][1]:
            own[-1] = (own[-1][0], max(b, own[-1][1]))
        else:
            own.append((a, b))
    return out
