"""Test items in training texts: made-up items, copies and near misses, and brute-force retrieval."""

import random

import pytest

from furrow.llm import decontamination as d

ITEM = "Which river flows through the old town of Marbeck before it meets the sea? It is the Alder."


@pytest.fixture()
def items(spark):
    return spark.createDataFrame([(1, ITEM), (2, "Name the three primary colours of light. Red, green and blue."),
                                  (3, None), (4, "")], "item_id long, text string")


def test_finds_items_whole_and_edited_but_no_near_misses(docs_of, items, monkeypatch):
    filler = " ".join(f"word{k}" for k in range(300))
    docs = docs_of([(1, f"{filler} {ITEM.upper()} {filler}"), (2, filler), (3, None), (4, ""),
                    (5, "Which river flows through the old town?"), (5, ITEM), (None, ITEM),
                    (6, filler.replace("word70 ", "Name the three primary colours of light: red, green and blue! "))])
    got = sorted(((r.doc_id, r.item_id) for r in d.find_leaks(docs, items).collect()), key=str)
    assert got == [(1, 1), (5, 1), (6, 2), (None, 1)]
    assert d.find_leaks(docs.limit(0), items).count() == 0
    assert d.find_leaks(docs, items.limit(0)).count() == 0
    kept = d.without_leaks(docs.withColumn("item_id", docs.doc_id), items)
    assert kept.columns == [*docs.columns, "item_id"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, 4, 5]
    monkeypatch.setattr(d, "ITEMS_PER_INDEX", 1)
    assert d.find_leaks(docs, items).count() == 4 and d.without_leaks(docs, items).count() == 4


def test_finds_items_made_of_common_words_alone():
    # Made-up items, one of them repeated: in a small benchmark, and in a twelfth of a larger one.
    assert len(d.ItemIndex([(1, ITEM, ""), (2, ITEM, "")]).leaks(f"Before it. {ITEM} After it.")) == 2
    other = [(k, f"Other{k} words{k} stand{k} here{k} alone{k}", "") for k in range(100)]
    index = d.ItemIndex([*((k, ITEM, "") for k in range(100, 110)), *other])
    filler = " ".join(f"word{k}" for k in range(300))
    assert sorted(leak[0] for leak in index.leaks(f"{filler} {ITEM} {filler}")) == list(range(100, 110))
    assert not index.leaks(f"{filler} Which river flows through the old town? {filler}")


def test_finds_questions_without_their_answer_and_long_answers_without_their_question():
    # Made-up items whose other half holds most of the rare words.
    question = "What is the name of the river that flows through the old town?"
    answer = " ".join(f"rare{k}" for k in range(30))
    short = "Who sailed north?"
    common = [(k, f"{question} In which year was number{k} built?", f"In {k}.") for k in range(10, 60)]
    index = d.ItemIndex([(1, question, answer), (2, short, answer.replace("rare", "other")), *common])
    filler = " ".join(f"word{k}" for k in range(300))
    assert 1 in [leak[0] for leak in index.leaks(f"{filler} {question} {filler}")]
    assert [leak[0] for leak in index.leaks(f"{filler} {answer.replace('rare', 'other')} {filler}")] == [2]
    assert not index.leaks(f"{filler} {short} {filler}") and not index.leaks(f"{filler} {answer} {filler}")


def test_retrieval_equals_scoring_every_item():
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(9000)]
    index = d.ItemIndex((k, " ".join(words[k * 40:k * 40 + 30]), "") for k in range(200))
    for k in range(60):
        own = set(words[k * 130:k * 130 + 100]) & index.ids.keys()
        terms = sorted(index.ids[w] for w in own)
        want = {}
        for t in terms:
            for part, score in zip(*index.postings[t][:2]):
                want[part] = want.get(part, 0) + score
        for least in (0.4, 0.7):
            got = dict(index.retrieve(terms, least))
            assert got == pytest.approx({p: s for p, s in want.items() if s >= least})
