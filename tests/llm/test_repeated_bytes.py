import random

import pyarrow as pa

from furrow.llm import repeated_bytes, repeats
from furrow.llm.repeated_bytes import remove_repeated_bytes
from furrow.llm.texts import encoded


def brute(rows, width):
    """Bytes left of each text, by a set of all strings seen so far."""
    seen, kept = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            s = data[i:i + width]
            if s in seen:
                gone[i:i + width] = [True] * width
            seen.add(s)
        kept[doc] = (bytes(b for b, g in zip(data, gone) if not g),
                     sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)))
    return kept


def made_up_texts(seed):
    """Texts sharing passages at odd offsets, with edits, inner repeats and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 7)))
    shared = [" ".join(word() for _ in range(60)) for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "a" * 1000), (3, "ab" * 400), (4, "x"), (5, "a" * 150)]
    for i in range(6, 60):
        parts = []
        for _ in range(r.randint(1, 4)):
            s = r.choice(shared)
            a = r.randint(0, len(s) - 1)
            s = s[a:a + r.randint(20, 400)]
            if r.random() < 0.5:
                k = r.randint(0, len(s))
                s = s[:k] + word() + s[k:]
            parts += [" ".join(word() for _ in range(r.randint(0, 30))), s]
        rows.append((i * 7 % 61 + 6, "\n".join(parts)))
    return list({i: (i, t) for i, t in rows}.values())


def test_equals_brute_force(docs_of):
    for seed, width in ((1, 100), (2, 100), (3, 41)):
        rows = made_up_texts(seed)
        got = {r.doc_id: (bytes(r.kept), len(r.removed))
               for r in remove_repeated_bytes(docs_of(rows).repartition(5), width).collect()}
        assert got == brute(rows, width)


def test_a_line_in_many_texts_is_not_compared_in_one_task(docs_of, monkeypatch):
    # Made-up texts that share a line with other text around it.
    r = random.Random(4)
    line = " The same line stands in every one of these texts, and what is around it always differs a little. "
    rows = [(k, f"{r.randint(0, 20):09d}{r.randint(0, 9)}{line}{r.randint(0, 9)}{r.randint(0, 20):09d}") for k in range(300)]
    index = repeated_bytes.doubling_index

    def bounded(width):
        def checked(tokens, windows, rank):
            assert sum(line[20:60].encode() in t for t in tokens) < 100, "too many stretches in one task"
            return index(width)(tokens, windows, rank)
        return checked
    monkeypatch.setattr(repeats, "GROUP_TOKENS", 3000, raising=False)
    monkeypatch.setattr(repeated_bytes, "doubling_index", bounded)
    got = {d.doc_id: (bytes(d.kept), len(d.removed)) for d in remove_repeated_bytes(docs_of(rows).repartition(5)).collect()}
    assert got == brute(rows, 100)


def test_large_groups_equal_brute_force(docs_of, monkeypatch):
    for most in (0, 3000):
        monkeypatch.setattr(repeats, "GROUP_TOKENS", most, raising=False)
        rows = [*made_up_texts(5), *made_up_texts(5)[:9]]
        got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeated_bytes(docs_of(rows).repartition(5)).collect()}
        assert got == brute(dict(rows).items(), 100)


def test_anchors_are_compared_a_few_at_a_time_and_never_parted():
    r = random.Random(6)
    texts = {anchor: r.randbytes(150) for anchor in range(6000)}
    rows = [dict(anchor=anchor, doc_id=doc, start=0, windows=51, body=None, tokens=text)
            for anchor, text in texts.items() for doc in (anchor, anchor + 6000)]
    sizes = []

    def index(tokens, windows, rank):
        sizes.append(sum(map(len, tokens)))
        return repeated_bytes.doubling_index(100)(tokens, windows, rank)

    batches = pa.Table.from_pylist(rows, repeats._OPEN).to_batches(max_chunksize=999)
    found = [span for spans in repeats._compared(index, iter(batches)) for span in spans.to_pylist()]
    assert sorted(s["doc_id"] for s in found) == list(range(6000, 12000))
    assert {(s["start"], s["windows"]) for s in found} == {(0, 51)}
    assert sum(sizes) == 12000 * 150 and max(sizes) < 1 << 19


def test_stretches_are_sorted_once(docs_of, monkeypatch):
    monkeypatch.setattr(repeats, "saved", lambda df, name: df)
    found = repeats.sieve(encoded(docs_of([(1, "a" * 200)])), repeated_bytes.Bytes(100), "test")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Sort ["), plan.count("Window [")) == (1, 2)


def test_odd_rows(spark, docs_of):
    text = " ".join(map(str, range(100)))
    twice = docs_of([(1, text), (1, text), (None, text), (2, text + " end")])
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_bytes(twice).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert remove_repeated_bytes(docs_of([])).count() == 0
