import hashlib
import math
from collections import defaultdict

import numpy as np

from furrow.llm import vector_codes as vc


def plain(rows):
    """Codes, errors, label errors and codebooks, step by step in Python's own integers."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    first = {}
    for i, _, v in kept:
        if i is not None:
            first[i] = min(v, first.get(i, v))
    books, out = [], [["", 0] for _ in kept]
    for p in range(16):
        cut = lambda v: v[p * len(v) // 16:(p + 1) * len(v) // 16]
        book = [cut(first[i]) for i in sorted(first)[:64]]
        find = lambda v: min((sum((a - b) ** 2 for a, b in zip(cut(v), e)), k) for k, e in enumerate(book))
        for _ in range(2):
            own = defaultdict(list)
            for _, _, v in kept:
                own[find(v)[1]].append(cut(v))
            book = [[sum(c) // len(c) for c in zip(*own[k])] if k in own else e for k, e in enumerate(book)]
        for o, (_, _, v) in zip(out, kept):
            distance, k = find(v)
            o[0], o[1] = o[0] + f"{k:02x}", o[1] + distance
        books += [str(x) for e in book for x in e]
    labels = defaultdict(int)
    for (_, label, _), o in zip(kept, out):
        labels[label] += o[1]
    sha = hashlib.sha256(",".join(books).encode()).hexdigest()
    return sorted(((i, *o, labels[label], sha) for (i, label, _), o in zip(kept, out)), key=repr)


def test_equals_plain_integers(spark):
    r = np.random.default_rng(1)
    for width, n in [(64, 300), (48, 40), (16, 200)]:
        rows = [(i, (r.normal(size=width) * r.choice([0.01, 1, 3])).tolist(), int(i % 4) if i % 5 else None) for i in range(n)]
        rows += [(3, rows[3][1], 1), (3, rows[9][1], 1), (None, rows[5][1], 1), (1000, rows[7][1], 7), (1000, rows[7][1], 7)]
        rows += [(-1, None, 1), (-2, [None] + rows[0][1][1:], 1), (-3, [math.nan] * width, 2), (-4, [-math.inf] * width, 2)]
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS whole", "2 AS of")
        assert sorted(map(tuple, vc.compress(vectors.repartition(3)).collect()), key=repr) == plain(rows)
    assert vc.compress(vectors.limit(0)).count() == 0
    assert vc.compress(vectors.where("vec_id < 0")).count() == 0


def test_transform_scales_distances():
    r = np.random.default_rng(2)
    for width in range(1, 18):
        a, b = r.integers(-999, 999, (2, 50, width))
        moved = vc.transformed(a) - vc.transformed(b)
        assert ((moved ** 2).sum(1) == ((a - b) ** 2).sum(1) * moved.shape[1]).all()


def test_codes_give_back_near_vectors(spark, small_dir):
    whole = vc.whole_vectors(spark.read.parquet(f"{small_dir}/embeddings.parquet"))
    books = vc.codebooks(whole)
    for row in vc.encode(whole, books).join(whole, "vec_id").collect():
        assert ((vc.decode(row.code, books) - row.whole) ** 2).sum() == row.error
