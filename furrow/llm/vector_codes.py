"""Compressing vectors to a few bytes by product quantisation, in whole numbers only.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in
the codebook of its position. To find that entry, parts and entries are padded with zeros to
a power of two and sent through an integer Walsh-Hadamard transform. It multiplies all
squared distances by the padded length and gathers most of a difference in the first
coefficients, ordered by how often their pattern changes sign. Adding up squared differences
in that order, an entry is out as soon as its sum exceeds the whole distance of another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.texts import batch, saved, table

# Components become whole numbers of this fraction.
SCALE = 256
_WHOLE = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("whole", pa.list_(pa.int64()))])
_CELL = pa.schema([("cell", pa.int64()), ("value", pa.int64())])
_CODE = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("code", pa.string()), ("error", pa.int64())])


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, padded to a power of two, in sequency order."""
    width = parts.shape[-1]
    size = 1 << max(width - 1, 0).bit_length()
    out = np.zeros((*parts.shape[:-1], size), np.int64)
    out[..., :width] = parts
    step = 1
    while step < size:
        pairs = out.reshape(*parts.shape[:-1], -1, 2, step)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(out.shape)
        step *= 2
    # Pattern i changes sign from j to j + 1 where their common bits with i differ in parity.
    at = np.arange(size)
    parity = np.bitwise_count(at[:, None] & at) & 1
    return out[..., np.argsort((parity[:, 1:] != parity[:, :-1]).sum(1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each part; of equals the first.

    Both come transformed, one part or entry per row.
    """
    size = parts.shape[1]
    sums = (parts[:, :1] - entries[:, 0]) ** 2
    guess = sums.argmin(1)
    most = ((parts - entries[guess]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= most[:, None])
    sums = sums[row, entry]
    for k in range(1, size):
        sums += (parts[row, k] - entries[entry, k]) ** 2
        left = sums <= most[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # Every part keeps its guess at least, and entries come in order.
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(parts)))) if len(parts) else sums
    best = np.flatnonzero(sums == least[row])
    return entry[best[np.searchsorted(row[best], np.arange(len(parts)))]], least // size


def _whole_numbers(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose vector is complete and finite, with floor(SCALE * x) of each component."""
    for rows in batches:
        rows = rows.filter(rows.column("vector").is_valid())
        vectors = rows.column("vector")
        sizes = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE
        ends = np.cumsum([0, *sizes])
        wrong = np.cumsum([0, *~np.isfinite(values)])
        fine = wrong[ends[1:]] == wrong[ends[:-1]]
        size = sizes[fine]
        kept = np.floor(values[np.repeat(fine, sizes)])
        if (size % parts).any():
            raise ValueError(f"vectors must have a multiple of {parts} components")
        # Sums of squared differences must fit into 64 bits.
        if len(kept) and np.abs(kept).max() * max(size.max() // parts, 1) >= 1 << 29:
            raise ValueError("vector components are too large for exact distances")
        rows = rows.filter(pa.array(fine))
        yield batch(_WHOLE, vec_id=rows.column("vec_id"), label=rows.column("label"), whole=pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *size]), pa.int32()), pa.array(kept.astype(np.int64))))


def _assigned(books: np.ndarray, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the vectors, and by part the nearest entries and their distances."""
    count, _, width = books.shape
    if (rows.column("whole").value_lengths().to_numpy() != count * width).any():
        raise ValueError(f"all vectors must have {count * width} components")
    parts = rows.column("whole").flatten().to_numpy().reshape(-1, count, width)
    found = [nearest(transformed(parts[:, p]), transformed(books[p])) for p in range(count)]
    return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _sums(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the parts that fall to each entry, and their number, over one task's vectors."""
    count, entries, width = books.shape
    total = np.zeros((count * entries, width + 1), np.int64)
    for rows in batches:
        parts, entry, _ = _assigned(books, rows)
        slots = entry + np.arange(count) * entries
        for k in range(width):
            # Sums of at most 2^16 whole numbers below 2^29 are exact in floating point as well.
            for at in range(0, len(parts), 1 << 12):
                total[:, k] += np.bincount(slots[at:at + (1 << 12)].ravel(), parts[at:at + (1 << 12), :, k].ravel(),
                                           len(total)).astype(np.int64)
        total[:, width] += np.bincount(slots.ravel(), minlength=len(total))
    used = np.flatnonzero(total)
    yield batch(_CELL, cell=used, value=total.ravel()[used])


def _codes(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        _, entry, distance = _assigned(books, rows)
        yield batch(_CODE, vec_id=rows.column("vec_id"), label=rows.column("label"),
                    code=[bytes(e).hex() for e in entry.astype(np.uint8)], error=distance.sum(1))


def whole_vectors(vectors: DataFrame, column: str = "embedding", parts: int = 16) -> DataFrame:
    """vec_id, label and the vector in whole numbers, without null, incomplete and infinite vectors."""
    return saved(vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col(column).alias("vector")).mapInArrow(
        lambda b: _whole_numbers(parts, b), "vec_id long, label long, whole array<long>"), "whole-vectors")


def codebooks(whole: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Entries by part and number, for vectors as ``whole_vectors`` returns them.

    They start from the vectors with the smallest ids (of equal ids the smallest vector), fewer
    if there are fewer. Each round moves every entry to the mean of its parts, rounded down.
    Only these entries and their sums come to the driver.
    """
    ids = whole.where("vec_id IS NOT NULL").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    first = whole.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("whole").alias("whole")).orderBy("vec_id").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len({len(r.whole) for r in first}) > 1:
        raise ValueError("all vectors must have the same number of components")
    books = np.array([r.whole for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        now = books
        cells = whole.mapInArrow(lambda b: _sums(now, b), "cell long, value long").groupBy("cell").agg(
            F.sum("value").alias("value")).collect()
        total = np.zeros((parts * len(first), books.shape[2] + 1), np.int64)
        total.ravel()[[c.cell for c in cells]] = [c.value for c in cells]
        sums, count = total[:, :-1].reshape(books.shape), total[:, -1].reshape(parts, -1, 1)
        books = np.where(count > 0, sums // np.maximum(count, 1), books)
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits for each part) and the squared error of every vector."""
    return whole.mapInArrow(lambda b: _codes(books, b), "vec_id long, label long, code string, error long")


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector in whole numbers that a code stands for."""
    return books[np.arange(len(books)), list(bytes.fromhex(code))].ravel()


def compress(vectors: DataFrame) -> DataFrame:
    """Codes and errors of all vectors (vec_id, embedding, label), with the error of their label.

    Vectors that are null or hold a null or infinite component or NaN are left out. Repeated
    rows are coded each, rows without vec_id too, but no codebook starts from them. Null labels count as one label,
    further columns are ignored, and an empty table gives an empty result. Vectors of
    different lengths, of a length that isn't a multiple of 16, or with components of millions
    raise an error.
    """
    whole = whole_vectors(vectors)
    books = codebooks(whole)
    codes = saved(encode(whole, books), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-byte code of every embedding."""
    return compress(table(spark, data_dir, "embeddings"))
