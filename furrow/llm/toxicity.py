"""Finding toxic texts and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled. Every sentence gets a score from its words, and a
document is toxic when at least one sentence is: the sentence scores are combined by
noisy-or, 1 - (1 - s1)(1 - s2)... . Training fits the word weights to the document labels
through that formula, so the scores point out the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from furrow.llm.texts import in_small_batches, table

# Labelled documents that a model is trained on at most; the sample is fixed by a hash of the id.
TRAINING_ROWS = 8000
# Words in fewer training documents say nothing reliable.
MIN_DOCS = 3

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_SCORES = StructType([StructField("score", DoubleType()), StructField("sentences", ArrayType(StructType([
    StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())])))])
_ARROW_SENTENCES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def sentence_words(text: str) -> list[list[str]]:
    """The different words of each sentence, in lower case."""
    return [list(dict.fromkeys(w)) for s in _SENTENCE.findall(text.lower()) if (w := _WORD.findall(s))]


@dataclass
class Model:
    """Sentence score: the logistic function of ``bias`` plus the weights of the sentence's words."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str, from_score: float = 0.5) -> tuple[float, list[dict]]:
        """The document's score, and place and score of the sentences from ``from_score`` on."""
        get, calm, found = self.weights.get, 0.0, []
        lower = text.lower()
        if len(lower) != len(text):  # some letters change length; places count in the text as given
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for m in _SENTENCE.finditer(lower):
            if own := set(_WORD.findall(m[0])):
                z = self.bias + sum(get(w, 0.0) for w in own)
                calm -= np.logaddexp(0, z) if z > -30 else 0.0
                if (s := 1 / (1 + np.exp(-z))) >= from_score:
                    found.append({"start": m.start(), "end": m.end(), "score": float(s)})
        return float(-np.expm1(calm)), found


def train(rows: Iterable[tuple[str, int]], steps: int = 200, rate: float = 0.1, shrink: float = 2e-4) -> Model:
    """Fit a model to (text, label) rows by gradient descent with Adam's step sizes."""
    docs, labels = [], []
    for text, label in rows:
        if sentences := sentence_words(text or ""):
            docs.append(sentences)
            labels.append(label)
    in_docs: dict[str, int] = {}
    for sentences in docs:
        for w in set().union(*sentences):
            in_docs[w] = in_docs.get(w, 0) + 1
    ids = {w: i for i, w in enumerate(w for w, n in in_docs.items() if n >= MIN_DOCS)}
    if not ids or len(set(labels)) < 2:
        share = float(np.mean(labels)) if labels else 0.0
        return Model(float(np.log((share + 1e-3) / (1 - share + 1e-3))), {})
    # Words by sentence and sentences by document, each as one flat array with its owner.
    word = np.array([ids[w] for d in docs for s in d for w in s if w in ids])
    sentence_of = np.repeat(np.arange(sum(map(len, docs))), [sum(w in ids for w in s) for d in docs for s in d])
    doc_of = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    label = np.array(labels, float)
    weight, bias = np.zeros(len(ids) + 1), -5.0
    weight[-1] = bias
    first, second = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, steps + 1):
        z = weight[-1] + np.bincount(sentence_of, weight[word], len(doc_of))
        calm = np.minimum(np.bincount(doc_of, -np.logaddexp(0, z), len(docs)), -1e-9)
        pull = np.where(label > 0, -np.exp(calm) / -np.expm1(calm), 1.0)[doc_of] / (1 + np.exp(-z))
        slope = np.append(np.bincount(word, pull[sentence_of], len(ids)), pull.sum()) / len(docs)
        slope[:-1] += shrink * np.sign(weight[:-1])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        weight -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return Model(float(weight[-1]), {w: float(weight[i]) for w, i in ids.items() if abs(weight[i]) > 0.3})


def in_test_fold(doc_id: str = "doc_id"):
    """The fifth of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from at most ``TRAINING_ROWS`` labelled documents outside the test fold."""
    known = labels.where(F.col("toxic").isNotNull() & ~in_test_fold()).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").orderBy("doc_id", "text")
    return train((r.text, r.toxic) for r in rows.toLocalIterator())


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, the score from 0 to 1, and the offending sentences with their places.

    Null and wordless texts score 0. Ids may be null or repeated; further columns are ignored.
    """
    @F.arrow_udf(_SCORES)
    def scores(text: pa.Array) -> pa.Array:
        each = [model.score(t or "") for t in text.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in each], pa.float64()),
                                           pa.array([f for _, f in each], _ARROW_SENTENCES)], ["score", "sentences"])

    return in_small_batches(docs).select("doc_id", scores("text").alias("s")).select("doc_id", "s.score", "s.sentences")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that has not seen the test fold."""
    docs = table(spark, data_dir, "documents")
    model = train_on(docs, table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", in_test_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
