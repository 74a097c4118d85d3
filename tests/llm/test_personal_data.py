import hashlib
import random
import re

from furrow.llm import personal_data as pd_ops

# All addresses, numbers and texts here are made up for the tests.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            d = re.sub(r"\D", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or \
                    kind == "phone" and 8 <= len(d) <= 15 or kind == "card" and 16 <= len(d) <= 19 and pd_ops.luhn(d):
                out.append((kind, *m.span()))
    return out


def test_strict_spans_equal_the_plain_patterns():
    r = random.Random(7)
    parts = ["a@b.co", "@", ".", "x_", "+", "1", "22", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "300.1.1.1.7",
             " ", "-", "+49 (30) 123-4567", "é", "a.b@c-d.e.f", "(", "00.1.2.3", "@c.d", "%"]
    for _ in range(6000):
        text = "".join(r.choice(parts) for _ in range(r.randint(1, 9)))
        assert pd_ops.strict_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 3_000_000, "a" * 3_000_000 + "@", "1." * 1_000_000, "+1" + " " * 1_000_000):
        pd_ops.candidates(text)


def test_reliabilities_find_the_labeler_that_guesses():
    """Two labelers agree and one guesses: the two decide."""
    votes = ["+++", "++-", "--+", "---"]
    real = pd_ops.reliabilities(votes, pd_ops.np.array([50.0, 50, 200, 200]))
    assert (real > 0.9).tolist() == [True, True, False, False]


def test_masks_and_odd_rows(docs_of):
    rows = [(i, f"Call me: phone 030 555 {1000 + i} or write to u{i}@mail.example.com") for i in range(80)]
    rows += [(100 + i, f"Of {i} things 12 were new.") for i in range(80)] + [(200, None), (201, ""), (None, "x@y.zz")]
    docs = docs_of(rows).selectExpr("*", "1 AS spans", "2 AS row", "3 AS new")
    out = pd_ops.mask_personal_data(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in out.collect()}
    assert got[3] == ("Call me: phone <PHONE> or write to <EMAIL>", 42)
    assert got[105] == ("Of 5 things 12 were new.", 24)
    assert got[200] == (None, None) and got[201] == ("", 0) and got[None] == ("<EMAIL>", 7)
    assert pd_ops.find_personal_data(docs.limit(0)).count() == 0
    assert pd_ops.mask_personal_data(docs.limit(0)).count() == 0


def test_job_reports_the_plain_patterns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = pd_ops.personal_data_spans(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        want = plain(texts[r.doc_id] or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in want) for k in PLAIN]
