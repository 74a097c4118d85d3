"""Near copies by n-gram overlap: groups equal those of a comparison of all pairs."""

import random

import pytest

from furrow.llm import ngram_join
from furrow.llm.components import components
from furrow.llm.ngram_join import Rule, near_copies, without_near_copies
from furrow.llm.texts import saved


def brute(rows, rule):
    """Smallest id reachable from each id, and set sizes, by comparing all pairs."""
    def shingles(text):
        own = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return {tuple(own[k:k + rule.size]) for k in range(max(1, len(own) - rule.size + 1))} if own else set()
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    for i in sorted(sets):
        seen, stack = set(), [i]
        while stack and least[i] == i:
            a = stack.pop()
            for b in sets:
                if b not in seen and sets[a] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b]):
                    seen.add(b)
                    stack.append(b)
        for b in seen:
            least[b] = min(least[b], i)
    return {i: (len(sets[i]), least[i]) for i in sets}


def made_up_texts(seed, copies, changes):
    r = random.Random(seed)
    some = lambda n: [f"{r.choice('abcdefgh')}{r.randint(0, 40)}" for _ in range(n)]
    rows = [None, "", " \n", "one", "One", "one two", "ONE two", "one two three"]
    for size in (9, 11, 12, 40, 150, 600):
        base = some(size)
        for _ in range(copies):
            own = list(base)
            for _ in range(r.randint(0, changes)):
                own[r.randrange(len(own))] = some(1)[0]
            rows.append(" ".join(own[:r.randint(len(own) * 9 // 10, len(own))]))
    r.shuffle(rows)
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("rule, copies, changes", [(Rule(3, 90), 40, 4), (Rule(), 25, 6)])
def test_groups_equal_those_of_all_pairs(docs_of, monkeypatch, rule, copies, changes):
    # Small limits, so that frequent n-grams and divided groups occur.
    monkeypatch.setattr(ngram_join, "FREQUENT", 4)
    monkeypatch.setattr(ngram_join, "TOGETHER", 10)
    monkeypatch.setattr(ngram_join, "HOME_GRAMS", 2000)
    rows = made_up_texts(3, copies, changes)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs_of(rows), rule).collect()}
    want = brute(rows, rule)
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_close_texts_without_links_make_few_rows(docs_of, monkeypatch):
    # Made-up texts that share most words: each has four words of its own, at places of which
    # two texts share one at most, so that any two differ a little too much.
    rows = []
    for i in range(120):
        own = [f"w{k}" for k in range(300)]
        for k in range(4):
            own[5 + 5 * (13 * k + (i % 13 + k * (i // 13)) % 13)] = f"x{i}"
        rows.append((i, " ".join(own)))
    stored = {}

    def counted(df, name):
        out = saved(df, name)
        stored[name] = max(stored.get(name, 0), out.count())
        return out

    monkeypatch.setattr(ngram_join, "saved", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs_of(rows), Rule()).collect()}
    assert got == brute(rows, Rule())
    assert len({c for _, c in got.values()}) == len(rows)
    assert max(stored.values()) < 20 * len(rows), stored


def test_one_row_of_each_group_stays(docs_of):
    text = " ".join(f"w{k}" for k in range(80))
    docs = docs_of([(4, text), (2, text + " end"), (2, text + " end"), (2, "another"), (None, text), (None, None),
                    (7, None), (8, None), (9, "another")])
    got = [(r.doc_id, (r.text or "")[-7:]) for r in without_near_copies(docs.withColumn("node", docs.doc_id)).collect()]
    assert sorted(got, key=str) == sorted([(2, "w79 end"), (2, "another"), (None, "w78 w79"), (None, ""),
                                           (7, ""), (8, "")], key=str)
    assert near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(10, 60)] + [(3, 3), (59, 8)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 60) if k not in (9,)}}
