"""Byte-level BPE encoding and decoding, with long texts encoded by many tasks.

A split pattern cuts a text into pre-tokens, which are encoded one by one. A long text is
dealt out in chunks that overlap, and each is split from its own first character. Such a
split may start inside a pre-token, but once two splits share a border they agree from there
on, as matching only looks forward. Chunks are therefore stitched at the first border that
both see in their overlap, and the pieces between the stitches are encoded on their own.
Chunks that share no border, inside a very long pre-token, stay together.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.texts import in_small_batches, saved, table

CHUNK = 1 << 16
OVERLAP = 1 << 10
# Borders this near to the end of a chunk depend on what follows.
UNSURE = 8
# Contractions, then runs of letters, digits, other characters and white space.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}


class ByteEncoder:
    """A vocabulary of byte strings with their ranks, from a file of base64 strings and numbers."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        make = lambda pattern, own=ranks: tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=own, special_tokens={})
        self.texts = make(_PATTERN.format(**_CLASSES))
        self._whole = make("(?s:.+)")
        strings = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            strings[rank] = token
        self.bytes_of = pa.array(strings, pa.binary())
        # Unicode versions differ between libraries, so the classes come from the one that encodes.
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        self._split = re.compile(_PATTERN.format(**{name: self._ranges(make(c, {bytes([i]): i for i in range(256)}), every)
                                                    for name, c in _CLASSES.items()}))

    @staticmethod
    def _ranges(members: tiktoken.Encoding, every: str) -> str:
        """The characters that a pattern of one class matches, as ranges."""
        codes = np.array([ord(c) for c in bytes(members.encode_ordinary(every)).decode()])
        first = np.flatnonzero(np.diff(codes, prepend=-2) > 1)
        last = np.append(first[1:], len(codes)) - 1
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[first], codes[last]))

    def borders(self, text: str) -> list[int]:
        """Where pre-tokens start, apart from those near the end."""
        return list(takewhile(lambda at: at <= len(text) - UNSURE, (m.start() for m in self._split.finditer(text))))

    def piece(self, text: str, start: int, stop: int) -> np.ndarray:
        """Ids of the pre-tokens from one border to another; the text behind them counts for matching."""
        known, out = {}, []
        for match in self._split.finditer(text, start):
            if match.start() >= stop:
                break
            token = match.group()
            if token not in known:
                known[token] = self._whole.encode_ordinary(token)
            out += known[token]
        return np.array(out, np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of the ids' strings, one after the other."""
        ends = np.cumsum([0, *ids.value_lengths().to_pylist()])
        tokens = self.bytes_of.take(ids.flatten())
        _, offsets, data = tokens.buffers()
        cuts = np.frombuffer(offsets, np.int32)[ends] if len(tokens) else np.zeros(len(ids) + 1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts.tobytes()), data])


@lru_cache(maxsize=1)
def encoder_of(path: str) -> ByteEncoder:
    """One encoder for all tasks of a Python worker, as loading it takes a while."""
    return ByteEncoder(path)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32))


def _ids_of_long_texts(docs: DataFrame, path: str) -> DataFrame:
    @F.arrow_udf("array<string>")
    def chunks(text: pa.Array) -> pa.Array:
        return pa.array([[t[at:at + CHUNK + OVERLAP] for at in range(0, len(t) - OVERLAP, CHUNK)]
                         for t in text.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("array<int>")
    def borders(text: pa.Array) -> pa.Array:
        return _lists([np.array(encoder_of(path).borders(t), np.int32) for t in text.to_pylist()])

    @F.arrow_udf("array<int>")
    def piece(text: pa.Array, start: pa.Array, stop: pa.Array) -> pa.Array:
        return _lists([encoder_of(path).piece(*r) for r in zip(*(c.to_pylist() for c in (text, start, stop)))])

    # The row number is stored with the chunks, so it stays the same if a task runs again.
    parts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), chunks("text").alias("chunks")).select(
        "doc_id", "row", F.posexplode("chunks").alias("at", "text"))
    parts = saved(parts.repartition("row", "at"), "text-chunks")
    seen = parts.select("row", "at", borders("text").alias("borders"))
    seen = seen.select("row", "at", F.filter("borders", lambda b: b < OVERLAP).alias("own"),
                       F.transform(F.filter("borders", lambda b: b >= CHUNK), lambda b: b - CHUNK).alias("next"))
    order = Window.partitionBy("row").orderBy("at")
    stitched = seen.withColumn("start", F.when(F.col("at") == 0, 0).otherwise(
        F.array_min(F.array_intersect("own", F.lag("next").over(order)))))
    # A chunk without a stitch belongs to the piece before it.
    pieces = stitched.select("row", "at", "start", F.max(F.when(F.col("start").isNotNull(), F.col("at"))).over(order).alias("piece"))
    after = Window.partitionBy("row").orderBy("piece")
    joined = parts.join(pieces, ["row", "at"]).groupBy("row", "piece").agg(
        F.first("doc_id").alias("doc_id"), F.max("start").alias("start"), F.max("at").alias("last"),
        F.sort_array(F.collect_list(F.struct("at", "text"))).alias("chunks"))
    whole = F.array_join(F.transform("chunks", lambda c: F.when(
        c["at"] < F.col("last"), F.substring(c["text"], F.lit(1), F.lit(CHUNK))).otherwise(c["text"])), "")
    stop = F.coalesce((F.col("last") + 1 - F.col("piece")) * CHUNK + F.lead("start").over(after), F.lit((1 << 31) - 1))
    return joined.select("row", "piece", "doc_id", whole.alias("text"), "start", stop.cast("int").alias("stop")).select(
        "row", "piece", "doc_id", piece("text", "start", "stop").alias("ids")).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces")).select(
        "doc_id", F.flatten("pieces.ids").alias("ids"))


def _ranks_file(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and token ids (array of int) of every text.

    ``ranks`` is a file of byte strings with their ranks (default:
    ``byte_bpe_multi_50k.tiktoken`` in $TOKENIZER_DIR). Names of special tokens are ordinary
    text. Null and empty texts have no ids; doc_id may be null or repeated, each row is
    encoded, further columns are ignored, and an empty table gives an empty result.
    """
    path = _ranks_file(ranks)

    @F.arrow_udf("array<int>")
    def ids(text: pa.Array) -> pa.Array:
        return _lists([encoder_of(path).texts.encode_to_numpy(t) for t in text.to_pylist()])

    texts = in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > CHUNK + OVERLAP
    return texts.where(~long).select("doc_id", ids("text").alias("ids")).unionByName(
        _ids_of_long_texts(texts.where(long), path))


def decoded(ids: Column, ranks: str | None = None) -> Column:
    """The bytes that token ids stand for: their strings, one after the other."""
    path = _ranks_file(ranks)

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        return encoder_of(path).decode(ids)

    return joined(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and hash of every document's token ids, and the hash of the text they decode to."""
    hashed = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
    return encode(table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), hashed.alias("ids_sha256"),
        F.sha2(decoded(F.col("ids")), 256).alias("decoded_sha256"))
