"""Quality rules for texts, with thresholds that adapt to each language and source.

Fixed rules reject texts that are too short or mostly repeat themselves. Further rules
compare rates (symbols, capitals, repeated lines) with what is usual: quantile sketches
of each rate, kept per language and source and merged per language, give an upper fence,
and texts beyond it are rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from furrow.llm.stretches import word_grams
from furrow.llm.texts import in_small_batches, saved, table, word_hashes, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PHRASE = 5  # words in a phrase that counts as repeated
SYMBOLS = b"#*$%&|<>"
# Rates judged by fences, each with a level that is never held against a text: a source
# whose texts hold no symbol at all would otherwise reject the first one that does.
TOLERATED = {"symbol_rate": 0.08, "capital_rate": 0.25, "repeated_line_rate": 0.3}
# A fence lies a quarter and this many interquartile ranges above the upper quartile.
FENCE = 3.0
# Texts that the language's fence counts for when it is averaged with a source's own.
PRIOR_TEXTS = 20
SKETCH_K = 400

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_SPACES = bytes([32, *range(9, 14)])
_CAPITALS = bytes(range(65, 91))


def _repeated_words(own: list[bytes]) -> int:
    """Words inside phrases that occur twice or more in the text."""
    grams = word_grams(word_hashes(own), PHRASE)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams)
    equal = grams[order][1:] == grams[order][:-1]
    if not equal.any():
        return 0
    steps = np.zeros(len(own) + 1, np.int64)
    starts = np.unique(np.concatenate((order[1:][equal], order[:-1][equal])))
    steps[starts] += 1
    steps[starts + PHRASE] -= 1
    return int((np.cumsum(steps) > 0).sum())


def counts(text: bytes) -> tuple[int, ...]:
    """The numbers named in ``_COUNTS`` for one UTF-8 text."""
    own = words(text)
    inside = text.translate(None, _SPACES)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return (len(own), len(inside.decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(own), len(lines),
            len(text) - len(text.translate(None, _CAPITALS)))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in _COUNTS]))
def _measures(text: pa.Array) -> pa.Array:
    each = list(zip(*map(counts, text.to_pylist()))) or [[]] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in each], names=_COUNTS)


# Spark may move a condition on the counts before the step that makes them, and then counts every
# text twice, in two Python workers for each task. It never does so for nondeterministic functions.
_measures = _measures.asNondeterministic()


def _rate(part: str, whole: str) -> Column:
    return F.coalesce(F.col(f"m.{part}") / F.nullif(F.col(f"m.{whole}"), F.lit(0)), F.lit(0.0))


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """Each row's language, source and counts (``m``), and in ``row`` its columns ``keep`` (default all)."""
    return in_small_batches(docs).select(F.struct(*(keep or ["*"])).alias("row"), "lang", "source",
                       _measures(F.coalesce("text", F.lit("")).cast("binary")).alias("m"))


def _rates(measured: DataFrame) -> DataFrame:
    return measured.withColumns({"symbol_rate": _rate("n_symbols", "n_words"),
                                 "capital_rate": _rate("n_capitals", "word_chars"),
                                 "repeated_line_rate": _rate("n_dup_lines", "n_lines")})


def fences(measured: DataFrame) -> DataFrame:
    """Upper fences of every rate per language and source.

    Sketches merge, so a source with a third of all texts is summed up where its rows lie.
    The fence of a source with few texts leans on that of its language.
    """
    sketches = _rates(measured).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r, SKETCH_K).alias(r) for r in TOLERATED))
    merged = sketches.groupBy("lang").agg(
        *(F.kll_merge_agg_double(r).alias(f"all_{r}") for r in TOLERATED)).withColumnRenamed("lang", "all_lang")

    def fence(sketch: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return 1.25 * high + FENCE * (high - low)

    own = F.col("n") / (F.col("n") + PRIOR_TEXTS)
    return sketches.join(merged, F.col("lang").eqNullSafe(F.col("all_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *(F.greatest(own * fence(r) + (1 - own) * fence(f"all_{r}"), F.lit(t)).alias(f"most_{r}")
          for r, t in TOLERATED.items()))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with base_failed (the fixed rules) and kept (no rule rejects the text).

    Null languages and sources form groups of their own. Null texts have no words and fail.
    """
    n = F.col("m.n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * n)
    within = reduce(lambda a, b: a & b, (F.col(r) <= F.col(f"most_{r}") for r in TOLERATED))
    return (_rates(measured).join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                                  & F.col("source").eqNullSafe(F.col("of_source")))
            .select("row", "m", failed.alias("base_failed"), (~failed & within).alias("kept")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no quality rule rejects, with their columns unchanged.

    Works with any further columns; an empty table stays empty.
    """
    limits = saved(fences(measure(docs, "lang")), "quality-fences")
    return judge(measure(docs), limits).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, and whether the quality rules keep it."""
    measured = saved(measure(table(spark, data_dir, "documents"), "doc_id"), "quality-measures")
    return judge(measured, saved(fences(measured), "quality-fences")).select(
        "row.doc_id", *(f"m.{c}" for c in _COUNTS[:5]), "base_failed", "kept")
