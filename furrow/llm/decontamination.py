"""Finding test items of benchmarks in training texts, with a BM25 index of the items.

Every training text is cut into overlapping passages, and each passage is a query against
an inverted index of the items. Impacts are shares of an item's own full score, so a
passage holding the whole item scores 1 and one threshold serves items of every length.
A question or answer that counts without the other is indexed by itself as well.
Block-max WAND retrieves all items above it while skipping those that cannot reach it.
An item counts as leaked when the text also holds its word sequences: those of the
question and of the answer are compared one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.stretches import word_grams
from furrow.llm.texts import batch, in_small_batches, table, word_hashes

# Words from one passage to the next; a passage holds twice as many, so it contains every
# part of an item whole.
STEP = 64
# Share of an item's full BM25 score at which it is retrieved.
RETRIEVED = 0.7
PHRASE = 5
# Share of an item's phrases that a text must hold, and words that a question needs to count alone.
OVERLAP = 0.8
QUESTION_WORDS = 8
# Items in one index, which bounds what is sent to the executors. More items take further passes.
ITEMS_PER_INDEX = 50_000
# Neighbouring parts of items that share their highest impacts.
BLOCK = 4
# Words in a larger share of the parts are common: they are bounded together, not one by one.
COMMON = 0.05
K1, B = 1.2, 0.75

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.?!])\s+(?=\S)")
_LEAK = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                   ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
_LEAK_DDL = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def tokens(text: str | None) -> list[str]:
    """Lower-case words; punctuation and white space don't count."""
    return _WORD.findall((text or "").lower())


def phrases(words: list[str]) -> np.ndarray:
    """Hashes of all runs of five words, or of the whole sequence if it is shorter."""
    hashes = word_hashes([w.encode() for w in words])
    return np.unique(word_grams(hashes, min(PHRASE, max(1, len(words)))))


def question_and_answer(text: str | None) -> tuple[str, str]:
    """An item's text parted before its last sentence."""
    text = (text or "").strip()
    ends = list(_SENTENCE_END.finditer(text))
    return (text[:ends[-1].start()], text[ends[-1].end():]) if ends else (text, "")


class ItemIndex:
    """Inverted index of items given as (item_id, question, answer).

    Long items are indexed in parts. A question or answer that is a leak by itself has parts
    of its own, as it can be a small share of the whole item's score.
    """

    def __init__(self, items: Iterable[tuple[int, str, str]]):
        self.items, parts, wholes, self.owner = [], [], [], []
        for item_id, question, answer in items:
            asked, answered = tokens(question), tokens(answer)
            own = asked + answered
            if not own:
                continue
            whole = phrases(own)
            self.items.append((item_id, len(asked), phrases(asked), phrases(answered), whole))
            alone = [some for some in (asked, answered) if 0 < len(some) < len(own) and (
                some is asked and len(asked) >= QUESTION_WORDS or np.isin(whole, phrases(some)).mean() >= OVERLAP)]
            for some in (own, *alone):
                n = -(-len(some) // STEP)
                for k in range(n):
                    parts.append(Counter(some[len(some) * k // n:len(some) * (k + 1) // n]))
                    self.owner.append(len(self.items) - 1)
                    if some is own:
                        wholes.append(parts[-1])
        # Parts that repeat a share of their item don't make its words less telling.
        df = Counter(w for p in wholes for w in p)
        self.ids = {w: i for i, w in enumerate(df, 1)}
        mean = sum(p.total() for p in wholes) / max(1, len(wholes))
        self.postings: list[tuple[list[int], list[float], dict[int, float]]] = [([], [], {}) for _ in range(len(df) + 1)]
        for number, part in enumerate(parts):
            long = K1 * (1 - B + B * part.total() / mean)
            impact = {w: np.log1p((len(wholes) - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + long)
                      for w, n in part.items()}
            full = sum(impact.values())
            for w, score in impact.items():
                where, scores, highest = self.postings[self.ids[w]]
                where.append(number)
                scores.append(float(score / full))
                highest[number // BLOCK] = max(highest.get(number // BLOCK, 0.0), scores[-1])
        self.top = np.array([max(scores, default=0.0) for _, scores, _ in self.postings])
        self._bound_blocks(len(parts))

    def _bound_blocks(self, parts: int) -> None:
        """Block maxima of the rarer words in flat arrays, and the most that common words add in each block.

        Where common words alone can reach the threshold, a block has the maxima of all its words.
        """
        self.n_blocks = -(-parts // BLOCK)
        common = [len(where) > max(1, COMMON * parts) for where, _, _ in self.postings]
        share = np.zeros(self.n_blocks * BLOCK)
        for (where, scores, _), c in zip(self.postings, common):
            if c:
                share[where] += scores
        self.common = share.reshape(-1, BLOCK).max(1)
        enough = self.common >= RETRIEVED - 1e-9
        self.common[enough] = 0.0
        alone = set(np.flatnonzero(enough).tolist())
        single = [{b: s for b, s in highest.items() if b in alone} if c else highest
                  for (_, _, highest), c in zip(self.postings, common)]
        self.size = np.array([len(r) for r in single])
        self.begin = np.cumsum(self.size) - self.size
        self.block = np.array([b for r in single for b in r], np.int64)
        self.highest = np.array([s for r in single for s in r.values()], float)

    def promising(self, terms: np.ndarray, passages: int) -> np.ndarray:
        """Passages in which some block of items can reach the threshold."""
        at = np.flatnonzero(self.size[terms])
        step, size = at // STEP, len(self.postings)
        # Words at ``step`` stand in the passage that starts there and in the one before.
        both = np.unique(np.concatenate((step * size, (step - 1) * size)) + np.tile(terms[at], 2))
        passage, term = both // size, both % size
        inside = (passage >= 0) & (passage < passages)
        passage, term = passage[inside], term[inside]
        count = self.size[term]
        flat = np.repeat(self.begin[term] - np.cumsum(count) + count, count) + np.arange(count.sum())
        where, which = np.unique(np.repeat(passage, count) * self.n_blocks + self.block[flat], return_inverse=True)
        reach = np.bincount(which, self.highest[flat], len(where)) + self.common[where % self.n_blocks]
        return np.unique(where[reach >= RETRIEVED - 1e-9] // self.n_blocks)

    def retrieve(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All parts that score ``least`` or more for the different words ``terms``, by block-max WAND."""
        found = []
        # Cursors: [current part, its place in the postings, term], kept in order of parts.
        cursors = sorted([self.postings[t][0][0], 0, t] for t in terms)
        while cursors:
            bound = 0.0
            for pivot, (part, _, term) in enumerate(cursors):
                bound += self.top[term]
                if bound >= least:
                    break
            else:
                break
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == part:
                pivot += 1
            block = part // BLOCK
            # Terms before the pivot may also stand in its block.
            if sum(self.postings[t][2].get(block, 0.0) for _, _, t in cursors[:pivot + 1]) < least:
                target = (block + 1) * BLOCK
                if pivot + 1 < len(cursors):
                    target = min(target, cursors[pivot + 1][0])
            elif cursors[0][0] == part:
                score = sum(self.postings[t][1][at] for _, at, t in cursors[:pivot + 1])
                if score >= least:
                    found.append((part, score))
                target = part + 1
            else:
                target = part
            moved = []
            for _, at, term in cursors[:pivot + 1]:
                where = self.postings[term][0]
                at = bisect_left(where, target, at)
                if at < len(where):
                    moved.append([where[at], at, term])
            cursors = sorted(moved + cursors[pivot + 1:])
        return found

    def leaks(self, text: str) -> list[tuple[int, float, float, float]]:
        """Items whose phrases the text holds: id, best score, overlap of question and of answer."""
        words = tokens(text)
        if not (words and self.items):
            return []
        terms = np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words))
        best: dict[int, float] = {}
        for passage in self.promising(terms, max(1, -(-len(words) // STEP) - 1)).tolist():
            different = np.unique(terms[passage * STEP:(passage + 2) * STEP])
            for part, score in self.retrieve(different[different > 0].tolist(), RETRIEVED):
                best[self.owner[part]] = max(best.get(self.owner[part], 0.0), score)
        if not best:
            return []
        # Both lengths of phrases: those of short questions and answers are shorter.
        own = word_hashes([w.encode() for w in words])
        held = {n: word_grams(own, n) for n in range(1, PHRASE + 1)}

        def overlap(wanted: np.ndarray, size: int) -> float:
            return float(np.isin(wanted, held[size]).mean()) if len(wanted) else 1.0

        out = []
        for item, score in best.items():
            item_id, asked, question, answer, whole = self.items[item]
            q = overlap(question, min(PHRASE, max(1, asked)))
            a = max(overlap(answer, n) for n in held)
            if (q >= OVERLAP and asked >= QUESTION_WORDS) or max(overlap(whole, n) for n in held) >= OVERLAP:
                out.append((item_id, score, q, a))
        return out


def _found(index: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        each = [(doc, *leak) for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())
                for leak in index.value.leaks(text)]
        yield batch(_LEAK, **dict(zip(_LEAK.names, map(list, zip(*each)))) if each else dict.fromkeys(_LEAK.names, []))


def indexes(items: DataFrame) -> list[Broadcast]:
    """Indexes of all items, each of about ``ITEMS_PER_INDEX``, sent to the executors.

    ``items`` has item_id and text, and may have an ``answer``; without one, the last sentence
    of the text is taken as the answer. Null and wordless items match nothing.
    """
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    rows = items.where("text IS NOT NULL").select("item_id", "text", answer.alias("answer"))
    passes = max(1, -(-rows.count() // ITEMS_PER_INDEX))
    parts = (rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text")
             for k in range(passes))
    return [items.sparkSession.sparkContext.broadcast(ItemIndex(
        (r.item_id, *((r.text, r.answer) if r.answer else question_and_answer(r.text)))
        for r in part.toLocalIterator())) for part in parts]


def _clean(index: Broadcast) -> Column:
    @F.arrow_udf("boolean")
    def clean(text: pa.Array) -> pa.Array:
        return pa.array([not index.value.leaks(t or "") for t in text.to_pylist()], pa.bool_())
    return clean("text")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item it holds: score, overlap of question and of answer.

    See ``indexes`` for the items. Every whole text is searched where it lies, without a
    shuffle. Null and wordless texts match nothing; an empty table of either kind gives an
    empty result. Ids may be null or repeated: each row is searched on its own, and items that
    share an id are reported each. Further columns are ignored.
    """
    texts = in_small_batches(docs).where("text IS NOT NULL").select("doc_id", "text")
    return reduce(DataFrame.unionByName, (texts.mapInArrow(lambda rows, index=index: _found(index, rows), _LEAK_DDL)
                                          for index in indexes(items)))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with their columns unchanged.

    Null texts stay.
    """
    return reduce(lambda rows, index: rows.where(_clean(index)), indexes(items), in_small_batches(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the document."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
