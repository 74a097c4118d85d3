"""Grouping near copies by an exact Jaccard join over word n-grams.

Two texts are linked when their sets of n-grams overlap by a given share. The join finds
every such pair without comparing all texts:

1. Equal sets are one *class*. A class can only have a partner if few of its n-grams occur
   in no other class; counting a fixed quarter of all n-grams rules most classes out.
2. In one global order, classes that nobody shares first, any two linked classes have
   common n-grams near the start of both. These prefixes are indexed: rare n-grams one by
   one, frequent ones in combinations of two, for which the prefix is extended.
3. Classes meeting under a key are compared by a parity sketch, whose distance never
   exceeds the true one. Those that may be linked go to one *home*, named after the class
   with the lowest number among them. Near copies meet under many keys, but these lead to
   few homes, so their sets are dealt out a few times only.
4. Within a home, sets are compared in full unless links already join them. Only links that
   join two groups are returned, so a home never makes more rows than it has classes.

Links are always verified on the full sets. 64-bit hashes stand for n-grams and classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.components import components
from furrow.llm.stretches import mix, word_grams
from furrow.llm.texts import batch, encoded, saved, table, whole_groups, word_hashes, words

# An n-gram in the prefixes of this many classes is frequent.
FREQUENT = 16
# Classes under one key that a task compares; keys that may hold more are spread in blocks.
TOGETHER = 4000
SKETCH_BITS = 256
# N-grams of a home's sets that a task compares with as many others; larger homes are spread in blocks.
HOME_GRAMS = 1 << 20
# Bits of the filter that tells which texts can have partners: 8 MB, however many there are.
FILTER_BITS = 1 << 26
_QUARTER = np.uint64(1 << 62)

_CLASS = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int64())])
_GRAM = pa.schema([("gram", pa.int64()), ("node", pa.int64())])
_SET = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("grams", pa.list_(pa.int64())), ("sketch", pa.binary())])
_PREFIX = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("level", pa.int64()), ("need", pa.int64()),
                     ("sketch", pa.binary()), ("grams", pa.list_(pa.int64()))])
_KEYS = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("sketch", pa.binary()), ("keys", pa.list_(pa.int64()))])
_MET = pa.schema([("lead", pa.int64()), ("node", pa.int64()), ("n", pa.int64())])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@dataclass(frozen=True)
class Rule:
    """Link two sets of ``size``-word shingles when they share ``percent`` of their union."""

    size: int = 5
    percent: int = 80

    def spare(self, n):
        """Most n-grams of a set of ``n`` that a linked set can lack."""
        return n * (100 - self.percent) // 100

    def near(self, n, other, bits) -> np.ndarray:
        """Whether sets of ``n`` and ``other`` n-grams may be linked, given the ``bits`` in which their sketches differ."""
        apart = np.maximum(np.bitwise_count(bits).sum(1, dtype=np.int64), np.abs(n - other))
        return apart * (100 + self.percent) <= (100 - self.percent) * (n + other)

    def levels(self, n: int) -> set[int]:
        """Size levels at which a set of ``n`` meets partners; a pair's level is that of its smaller set."""
        return {(n - self.spare(n)).bit_length(), n.bit_length()}


def n_grams(text: bytes, size: int) -> np.ndarray:
    """Ordered different hashes of a text's n-grams, A-Z in lower case; a shorter text is one n-gram."""
    hashes = word_hashes(words(text.lower()))
    return np.unique(word_grams(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def digest(grams: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64))


def parity_sketch(grams: np.ndarray) -> bytes:
    """Bits that flip with every n-gram hashed to them: sets differ in at least as many n-grams as bits."""
    counts = np.bincount((grams >> np.uint64(8)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits(counts & 1).tobytes()


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _classes(rule: Rule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        sets = [n_grams(t, rule.size) for t in rows.column("text").to_pylist()]
        yield batch(_CLASS, doc_id=rows.column("doc_id"), node=[digest(s) if len(s) else None for s in sets],
                    n=[len(s) for s in sets])


def _quarter(rule: Rule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A fixed quarter of all possible n-grams, with the classes that hold them."""
    for rows in batches:
        own = {digest(s): s[:np.searchsorted(s, _QUARTER)]
               for t in rows.column("text").to_pylist() if len(s := n_grams(t, rule.size))}
        if own:
            yield batch(_GRAM, gram=np.concatenate(list(own.values())).view(np.int64),
                        node=np.repeat(np.array(list(own), np.int64), [len(s) for s in own.values()]))


def _sets(rule: Rule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        own = {}
        for text, node in zip(rows.column("text").to_pylist(), rows.column("node").to_pylist()):
            grams = n_grams(text, rule.size)
            if node not in own and digest(grams) == node:  # another text may have the same id
                own[node] = grams
        yield batch(_SET, node=list(own), n=[len(s) for s in own.values()],
                    grams=[s.view(np.int64) for s in own.values()], sketch=[parity_sketch(s) for s in own.values()])


def _groups_at(level: int) -> int:
    """Groups into which the frequent n-grams of a prefix fall, so that few combinations arise."""
    return max(1, (1 << level) // 32)


def _prefixes(rule: Rule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = []
        for i, (node, n, sketch) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("node", "n", "sketch")))):
            own = rows.column("alone")[i].values
            alone = np.zeros(0, np.uint64) if own is None else own.to_numpy().view(np.uint64)
            need = rule.spare(n) + 1 - len(alone)
            if need > 0:
                grams = rows.column("grams")[i].values.to_numpy().view(np.uint64)
                shared = np.setdiff1d(grams, alone, assume_unique=True).view(np.int64)
                out += [(node, n, k, need, sketch, shared[:need + _groups_at(k)]) for k in rule.levels(n)]
        yield batch(_PREFIX, **{c: [r[k] for r in out] for k, c in enumerate(_PREFIX.names)})


def _hash(*parts: int) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(b"".join(p.to_bytes(8, "little") for p in parts))).view(np.int64))


def signature_keys(node: int, level: int, need: int, grams: list[tuple[int, int]]) -> list[int]:
    """Keys of a class's prefix: ``grams`` in global order, each with the classes that share it.

    Linked classes lack fewer than ``need`` of each other's n-grams here. One absent n-gram
    undoes one single key; a group of k frequent ones keeps a common pair until k - 1 are absent.
    """
    keys, cover, groups = [], 0, {}
    for gram, count in grams:
        if count < FREQUENT:
            keys.append((_hash(level, gram), count))
            cover += 1
        else:
            before = groups.setdefault(gram % _groups_at(level), [])
            keys += [(_hash(level, other, gram), min(count, n)) for other, n in before]
            cover += bool(before)
            before.append((gram, count))
        if cover >= need:
            break
    out = []
    for key, count in keys:
        blocks = -(-count // TOGETHER)
        if blocks == 1:
            out.append(key)
        else:  # any two blocks meet under one key
            own = _hash(node % (1 << 64)) % blocks
            out += [_hash(key % (1 << 64), min(own, k), max(own, k)) for k in range(blocks) if k != own]
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        keys = []
        for i, (node, level, need) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("node", "level", "need")))):
            prefix = rows.column("prefix")[i].values
            grams, counts = (prefix.field(c).to_numpy() for c in ("gram", "count"))
            order = np.argsort(grams.view(np.uint64))
            keys.append(signature_keys(node, level, need, list(zip(
                grams.view(np.uint64)[order].tolist(), counts[order].tolist()))))
        yield batch(_KEYS, node=rows.column("node"), n=rows.column("n"), sketch=rows.column("sketch"), keys=keys)


def _sketches(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(rows.num_rows, -1)


def _met(rule: Rule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classes that may be linked with another one under their key, and the lowest of these classes.

    Rows come ordered by key.
    """
    for rows in whole_groups(batches, "key"):
        key, node, n = (rows.column(c).to_numpy() for c in ("key", "node", "n"))
        sketch, found, step = _sketches(rows), np.zeros(len(key), bool), 1
        at = np.arange(len(key) - 1)
        while len(at := at[at + step < len(key)]) and len(at := at[key[at] == key[at + step]]):
            one = at[~(found[at] & found[at + step]) & (node[at] != node[at + step])]
            one = one[rule.near(n[one], n[one + step], sketch[one] ^ sketch[one + step])]
            found[one] = found[one + step] = True
            step += 1
        if found.any():
            key, node, n = key[found], node[found], n[found]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            lead = np.repeat(np.minimum.reduceat(node, first), np.diff(np.append(first, len(key))))
            yield batch(_MET, lead=lead, node=node, n=n)


def joining_links(rule: Rule, sets: list[np.ndarray], sketch: np.ndarray) -> list[tuple[int, int]]:
    """Positions of linked sets, as many pairs as it takes to join all that links connect."""
    n = np.array([len(s) for s in sets])
    grams, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(n)[:-1])
    group, held, out = np.arange(len(sets)), np.zeros(len(grams), np.uint8), []
    for one in range(len(sets) - 1):
        near = one + 1 + np.flatnonzero(group[one + 1:] != group[one])
        near = near[rule.near(n[one], n[near], sketch[one] ^ sketch[near])]
        if not len(near):
            continue
        held[numbers[one]] = 1
        common = np.add.reduceat(held[np.concatenate([numbers[k] for k in near])],
                                 np.cumsum(n[near]) - n[near], dtype=np.int64)
        held[numbers[one]] = 0
        linked = near[100 * common >= rule.percent * (n[one] + n[near] - common)]
        joined, first = np.unique(group[linked], return_index=True)
        out += [(one, other) for other in linked[first].tolist()]
        group[np.isin(group, joined)] = group[one]
    return out


def _joined(rule: Rule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each home; rows come ordered by home."""
    for rows in whole_groups(batches, "home"):
        home, node, sketch = rows.column("home").to_numpy(), rows.column("node").to_numpy(), _sketches(rows)
        sets = [s.values.to_numpy() for s in rows.column("grams")]
        ends = np.append(np.flatnonzero(home[1:] != home[:-1]) + 1, len(home)).tolist()
        links = [(start + a, start + b) for start, end in zip([0, *ends], ends)
                 for a, b in joining_links(rule, sets[start:end], sketch[start:end])]
        if links:
            one, other = np.array(links).T
            yield batch(_LINK, a=node[one], b=node[other])


def _likely(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``texts`` without most rows whose doc_id isn't ``chosen``, told where they lie.

    Each id sets one bit of a bitmap of fixed size, which every task gets. An id that isn't
    chosen can share its bit with one that is, so a join with ``chosen`` must follow.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    marks = chosen.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(marks), F.bitmap_bucket_number(bit) == F.col("part")).where(
        F.getbit(byte, (at % 8).cast("int")) == 1).drop("part", "bits")


def _signatures(docs: DataFrame, classes: DataFrame, rule: Rule) -> tuple[DataFrame, DataFrame]:
    """Sets of the classes that may have partners, and their keys."""
    texts = encoded(docs).where("doc_id IS NOT NULL")
    owner = lambda grams: grams.groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("last")).where(
        "node = last")
    lonely = owner(texts.mapInArrow(lambda b: _quarter(rule, b), _ddl(_GRAM))).groupBy("node").agg(
        F.count("*").alias("alone"))
    # A set can only have a different partner if one n-gram more or less is still near enough.
    possible = (classes.where(F.col("n") * (100 - rule.percent) >= rule.percent).groupBy("node")
                .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")).join(lonely, "node", "left")
                .where(F.coalesce("alone", F.lit(0)) <= F.floor(F.col("n") * (100 - rule.percent) / 100)))
    possible = saved(possible.select("doc_id", "node"), "ngram-possible")
    sets = saved(_likely(texts, possible).join(possible, "doc_id").select("text", "node")
                 .mapInArrow(lambda b: _sets(rule, b), _ddl(_SET)), "ngram-sets")
    alone = owner(sets.select(F.explode("grams").alias("gram"), "node")).groupBy("node").agg(
        F.collect_list("gram").alias("alone"))
    prefixes = saved(sets.join(alone, "node", "left").mapInArrow(lambda b: _prefixes(rule, b), _ddl(_PREFIX)),
                     "ngram-prefixes")
    each = prefixes.select("node", "level", F.explode("grams").alias("gram"))
    counts = each.groupBy("level", "gram").count()
    indexed = each.join(counts, ["level", "gram"]).groupBy("node", "level").agg(
        F.collect_list(F.struct("gram", "count")).alias("prefix"))
    signed = prefixes.drop("grams").join(indexed, ["node", "level"]).mapInArrow(_signed, _ddl(_KEYS))
    return sets, saved(signed, "ngram-keys")


def _links(sets: DataFrame, signatures: DataFrame, rule: Rule) -> DataFrame:
    """Verified links that join all classes which any links connect."""
    rows = signatures.select(F.explode("keys").alias("key"), "node", "n", "sketch")
    met = saved(rows.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _met(rule, b), _ddl(_MET))
                .distinct(), "ngram-met")
    blocks = met.groupBy("lead").agg(F.ceil(F.sum("n") / HOME_GRAMS).alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    # Any two blocks of a home meet in one part of it.
    parts = met.join(blocks, "lead").select("lead", "node", own.alias("own"), F.explode(F.when(
        F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), own))).alias("other"))
    homes = saved(parts.select("node", F.xxhash64("lead", F.least("own", other), F.greatest("own", other)).alias("home")),
                  "ngram-homes")
    return homes.join(sets.select("node", "sketch", "grams"), "node").repartition("home").sortWithinPartitions(
        "home").mapInArrow(lambda b: _joined(rule, b), _ddl(_LINK))


def near_copies(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """doc_id, node, n_shingles and component_id of every row.

    ``node`` stands for the set of n-grams, ``component_id`` is the smallest doc_id that links
    lead to. Rows with equal sets are linked. Null, empty and wordless texts have no n-grams
    and are linked with nothing; neither are rows without an id, whose component is null.
    Repeated rows are returned each. An empty table gives an empty result, and further
    columns are ignored.
    """
    classes = saved(encoded(docs).mapInArrow(lambda b: _classes(rule, b), _ddl(_CLASS)), "ngram-classes")
    known = classes.where("doc_id IS NOT NULL AND node IS NOT NULL")
    sets, signatures = _signatures(docs, known, rule)
    linked = components(saved(_links(sets, signatures, rule), "ngram-links"))
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("first")).join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = saved(nodes.join(least, "component").select("node", "component_id"), "ngram-components")
    return classes.join(found, "node", "left").select(
        "doc_id", "node", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row of each group of near copies, that with the smallest id; columns stay unchanged.

    Rows without words or without an id all stay.
    """
    @F.arrow_udf("long")
    def node(text: pa.Array) -> pa.Array:
        sets = (n_grams(t, rule.size) for t in text.to_pylist())
        return pa.array([digest(s) if len(s) else None for s in sets], pa.int64())

    groups = saved(near_copies(docs, rule).where("doc_id IS NOT NULL AND node IS NOT NULL").groupBy("doc_id", "node").agg(
        F.first("component_id").alias("component_id"), F.count("*").alias("n")), "ngram-groups")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), node(text).alias("of"))
    same = (F.col("id") == F.col("doc_id")) & (F.col("of") == F.col("node"))
    kept = rows.join(groups.where("component_id <> doc_id OR n > 1"), same, "left_anti").select("row.*")
    # Rows that stand in the table several times are rare; only then are the texts dealt out again.
    repeated = groups.where("component_id = doc_id AND n > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["id", "of"]).select("row.*"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles."""
    return near_copies(table(spark, data_dir, "documents"), Rule(size=3, percent=90)).drop("node")
