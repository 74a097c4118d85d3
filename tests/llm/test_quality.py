import random
import re
from collections import Counter

from furrow.llm import quality


def plain(text):
    """The counts, one by one, from their definitions."""
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
    inside = {i + k for i in range(len(own) - 4) if phrases[tuple(own[i:i + 5])] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_counts_follow_their_definitions():
    r = random.Random(4)
    texts = ["", " \n \n", "a", "é ß x\n\né ß x\n", "a b c d e " * 9, "\n".join(["same line"] * 5)]
    texts += ["".join(r.choice("ab é\n\t|#$") for _ in range(r.randint(0, 300))) for _ in range(200)]
    for t in texts:
        assert quality.counts(t.encode())[:5] == plain(t)


def prose(r, n):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))


def test_fences_follow_the_source(spark):
    """Symbols are usual in one source and junk in the other; odd rows get a verdict too."""
    r = random.Random(5)
    rows = [(i, prose(r, 40), "en", "books") for i in range(400)]
    rows += [(i, prose(r, 40).replace(" ", " | "), "en", "tables") for i in range(400, 1400)]
    rows += [(2000, prose(r, 40).replace(" ", " | "), "en", "books"), (2001, prose(r, 40).upper(), "en", "books"),
             (2002, None, None, None), (2003, "", "en", None), (2004, prose(r, 40), None, None), (None, prose(r, 40), "en", "books")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "1 AS row", "2 AS m", "3 AS n", "4 AS kept")
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    ids = {x.doc_id for x in kept.collect()}
    assert ids == {*range(1400), 2004, None}
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_texts_are_counted_once_when_judged(docs_of, capsys):
    quality.good_documents(docs_of([(1, "some words")])).explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("ArrowEvalPython") == 1


def test_agrees_with_quality_labels(spark, data_root):
    """Hardly any text labelled good is rejected, apart from those the fixed rules reject."""
    folder = f"{data_root}/sf0.1"
    got = quality.quality_verdicts(spark, folder).where("NOT base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("quality", "kept").count().collect()
    n = {(x.quality, x.kept): x["count"] for x in got}
    assert n.get((1, False), 0) <= 0.002 * n[1, True]
    assert n.get((0, True), 0) <= 0.1 * n[0, False]
