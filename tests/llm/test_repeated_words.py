import random

import numpy as np

from furrow.llm import repeats
from furrow.llm.fm_index import FMIndex, matches
from furrow.llm.repeated_words import remove_repeated_words


def brute(rows, width):
    seen, kept = set(), {}
    for doc, text in sorted(rows):
        own = (text or "").encode().split()
        gone = [False] * len(own)
        for i in range(len(own) - width + 1):
            s = tuple(own[i:i + width])
            if s in seen:
                gone[i:i + width] = [True] * width
            seen.add(s)
        kept[doc] = b" ".join(w for w, g in zip(own, gone) if not g).decode()
    return kept


def made_up_texts(seed):
    """Texts sharing passages of few different words, with edits and odd rows."""
    r = random.Random(seed)
    some = lambda n: [r.choice("the a é and of cat DOG sat, mat.".split(" ")) + str(r.randint(0, 3)) for _ in range(n)]
    shared = [some(80) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, "a " * 90), (3, "one"), (4, " \n\t ")]
    for i in range(5, 70):
        text = []
        for _ in range(r.randint(1, 4)):
            s = list(r.choice(shared)[r.randint(0, 50):])
            if r.random() < 0.5:
                s[r.randint(0, len(s) - 1)] = "edit"
            text += some(r.randint(0, 15)) + s
        rows.append((i * 11 % 73 + 5, r.choice(" \n\t").join(text)))
    return list({i: (i, t) for i, t in rows}.values())


def test_equals_brute_force(docs_of):
    for seed, width in ((1, 20), (2, 7)):
        rows = made_up_texts(seed)
        got = {r.doc_id: r.kept for r in remove_repeated_words(docs_of(rows).repartition(5), width).collect()}
        assert got == brute(rows, width)


def test_large_groups_equal_brute_force(docs_of, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_TOKENS", 200)
    rows = made_up_texts(3)
    got = {r.doc_id: r.kept for r in remove_repeated_words(docs_of(rows).repartition(5)).collect()}
    assert got == brute(rows, 20)


def test_odd_rows(docs_of):
    text = " ".join(map(str, range(100)))
    rows = docs_of([(1, text), (1, text), (None, text), (2, text + " end")])
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(rows).collect()) == \
        [(0, 0), (1, 0), (1, 0), (2, 100)]
    assert remove_repeated_words(docs_of([])).count() == 0


def test_index_counts_every_pattern():
    r = np.random.default_rng(1)
    text = np.append(r.integers(1, 6, 400), 0)
    for width in (1, 3, 5):
        ends = np.arange(width, len(text))
        found, low, high = matches(FMIndex(text, 6, width), text, ends, width)
        want = [sum((text[e - width:e] == text[k:k + width]).all() for k in range(len(text) - width + 1)) for e in ends]
        assert dict(zip(found, high - low)) == {i: n for i, n in enumerate(want) if n > 1}
