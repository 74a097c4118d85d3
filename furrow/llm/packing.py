"""Packing tokenized texts into training sequences under several limits at once.

Vector bin packing: a piece of text asks for tokens, one segment and its loss-bearing
tokens, and goes into the open sequence whose remaining room points the same way (the
largest dot product of room and demand, each as a share of its limit). Where no open
sequence can take a piece whole, it is cut to fill the fullest one exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from furrow.llm.texts import batch, in_small_batches, table

_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("loss_tokens", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64()), ("ids", pa.binary())])
_PIECE_DDL = ("doc_id long, start long, length long, loss_tokens long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")
# Sequences that a task keeps open for further pieces.
OPEN_SEQUENCES = 32
# Encoded words that a Python worker remembers, also from one task to the next.
KNOWN_WORDS = 250_000
# Signs that are no part of the word they follow.
MARKS = b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~'


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


class WordIds(dict):
    """Ids of words as bytes, worked out when a word is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.missed = tokenizer, tokenizer.model, 0
        self.as_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False)
        # Lower-case words go straight to the model if this tokenizer only parts and maps them as expected.
        self.direct = all(self._word(w) == self._whole(w) for w in ("seeding", "ma\u00efs", "\u00e9t\u00e9")) and all(
            self._whole("seed" + m) == self._whole("seed") + self._whole(m) for m in (*MARKS.decode(), "!!", "&&&"))

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        mapped = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
        return b"".join([self.as_bytes[t.id] for t in self.model.tokenize(mapped)])

    def __missing__(self, word: bytes) -> bytes:
        self.missed += 1
        text, stem = word.decode(), word.rstrip(MARKS)
        # Latin letters in lower case are the same after any normalization.
        if self.direct and text.isalpha() and text.islower() and max(text) < "\u0250":
            ids = self._word(text)
        elif self.direct and stem and stem != word and stem.decode().isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = self._whole(text)
        if len(self) < KNOWN_WORDS:  # the first ones, as common words turn up early
            self[word] = ids
        return ids


class WordEncoder:
    """Token ids of texts, from a tokenizer that never joins text across white space.

    Each distinct run of text between spaces is looked up once for many texts, and remembered.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known = WordIds(tokenizer)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [ids for at in range(0, len(texts), 250) for ids in self._encode(texts[at:at + 250])]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        lower = pa.array([t.lower().replace(b"\n", b" ") for t in texts], pa.large_binary())
        runs = pc.split_pattern(lower, b" ")
        words = runs.flatten().dictionary_encode()
        self.known.missed = 0
        each = pa.array([self.known[w] for w in words.dictionary.to_pylist()], pa.large_binary())
        if len(self.known) >= KNOWN_WORDS and self.known.missed > len(each) // 2:
            self.known.clear()  # other texts than before
        _, ends, ids = each.take(words.indices).buffers()
        cuts = np.frombuffer(ends, np.int64)[runs.offsets.to_numpy()].tolist()
        return [ids[a:b].to_pybytes() if b > a else b"" for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, as loading it takes a while."""
    return WordEncoder(path)


@dataclass
class Packer:
    """Open sequences of one task. A piece is (text number, start, length, loss-bearing tokens)."""

    limits: Limits
    room: np.ndarray = field(init=False)
    held: list[list[tuple]] = field(init=False)
    full: list[list[tuple]] = field(default_factory=list)

    def __post_init__(self):
        self.most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        self.room = np.tile(self.most, (OPEN_SEQUENCES, 1))
        self.held = [[] for _ in range(OPEN_SEQUENCES)]

    def _put(self, slot: int, text: int, start: int, length: int, prompt: int) -> None:
        loss = max(0, start + length - max(start, prompt))
        self.held[slot].append((text, start, length, loss))
        self.room[slot] -= (length, 1, loss)
        if not self.room[slot].all():
            self._close(slot)

    def _close(self, slot: int) -> None:
        self.full.append(self.held[slot])
        self.held[slot], self.room[slot] = [], self.most

    def add(self, text: int, tokens: int, prompt: int = 0, start: int = 0) -> None:
        """Place one text of so many tokens, the first ``prompt`` of which bear no loss."""
        while start < tokens:
            length = min(tokens - start, self.limits.tokens)
            loss = max(0, start + length - max(start, prompt))
            need = np.array([length, 1, loss], float)
            fits = (self.room >= need).all(1)
            if fits.any():
                slot = int(np.where(fits, (self.room / self.most) @ (need / self.most), -1).argmax())
            else:
                # Fill the fullest sequence; its loss room counts from where loss begins.
                slot = int(self.room[:, 0].argmin())
                free = max(0, prompt - start) + int(self.room[slot, 2])
                length = min(length, int(self.room[slot, 0]), free)
            self._put(slot, text, start, length, prompt)
            start += length

    def finish(self, prompts: dict[int, int]) -> None:
        """Fill the fullest open sequences with the pieces of the emptiest, and close the rest.

        What is left at the end goes into sequences whose lengths are powers of two, which
        need no padding.
        """
        left = sorted((s for s in range(OPEN_SEQUENCES) if self.held[s]), key=lambda s: self.room[s, 0])
        pieces = [p for s in left for p in self.held[s]]
        for slot in left:
            self.held[slot], self.room[slot] = [], self.most
        total = sum(p[2] for p in pieces)
        size, sequence, segments, loss_held = 0, [], 0, 0
        for text, start, length, _ in pieces:
            prompt, end = prompts.get(text, 0), start + length
            while start < end:
                if not sequence:
                    size = min(self.limits.tokens, 1 << (total.bit_length() - 1))
                    room, segments, loss_held = size, self.limits.segments, self.limits.loss_tokens
                take = min(end - start, room, max(0, prompt - start) + loss_held)
                loss = max(0, start + take - max(start, prompt))
                sequence.append((text, start, take, loss))
                start, room, segments, loss_held, total = start + take, room - take, segments - 1, loss_held - loss, total - take
                if not (room and segments and loss_held):
                    self.full.append(sequence)
                    sequence = []
        if sequence:
            self.full.append(sequence)


def _packed(path: str, end_id: int, limits: Limits, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, packer = encoder_of(path), Packer(limits)
    end = np.array([end_id], "<u4").tobytes()
    next_id = TaskContext.get().partitionId() << 40
    texts: dict[int, tuple] = {}  # number: (doc_id, ids, tokens without loss), while pieces are open
    number = 0

    def rows() -> pa.RecordBatch:
        nonlocal next_id
        out = {name: [] for name in _PIECE.names}
        for sequence in packer.full:
            offset = 0
            for text, start, length, loss in sequence:
                doc, ids, _ = texts[text]
                for name, value in zip(_PIECE.names, (doc, start, length, loss, len(ids) // 4, next_id, offset,
                                                      ids[4 * start:4 * (start + length)])):
                    out[name].append(value)
                offset += length
            next_id += 1
        packer.full.clear()
        return batch(_PIECE, **out)

    for part in batches:
        prompts = encoder.encode(part.column("prompt").to_pylist())
        for doc, before, ids in zip(part.column("doc_id").to_pylist(), prompts,
                                    encoder.encode(part.column("text").to_pylist())):
            texts[number] = (doc, before + ids + end, len(before) // 4)
            packer.add(number, len(texts[number][1]) // 4, len(before) // 4)
            number += 1
        yield rows()
        waiting = {p[0] for held in packer.held for p in held}
        texts = {k: v for k, v in texts.items() if k in waiting}
    packer.finish({k: v[2] for k, v in texts.items()})
    yield rows()


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, limits: Limits = Limits(),
         prompt: str | None = None) -> DataFrame:
    """Pieces of all documents, placed into sequences.

    ``tokenizer`` is a file for the tokenizers library whose pre-tokenizer parts words at
    white space and ignores case (default: ``word_bpe_49k.json`` in $TOKENIZER_DIR);
    ``end_id`` closes every document. The column named by ``prompt`` is put before the
    text and bears no loss, as the request in instruction data. Each token lies in exactly
    one piece. Returns for each piece its document, place, loss-bearing tokens, sequence,
    offset in the sequence and ids (little-endian unsigned 32-bit).

    Each task packs the rows it reads, without a shuffle. Null texts and prompts are
    empty, so their documents hold the closing id alone; ids may be null or repeated, and
    further columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = lambda c: F.coalesce(c.cast("string"), F.lit("")).cast("binary")
    return in_small_batches(docs).select("doc_id", text(F.col("text")).alias("text"),
                       text(F.col(prompt) if prompt else F.lit("")).alias("prompt")).mapInArrow(
        lambda batches: _packed(path, end_id, limits, batches), _PIECE_DDL)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of at most 4096 tokens."""
    return pack(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
