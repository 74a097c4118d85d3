import base64
import hashlib
import os
import random

import tiktoken
from pyspark.sql import functions as F

from furrow.llm.byte_pairs import CHUNK, OVERLAP, decoded, encode, encoded_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_and_decodes_to_the_text(docs_of):
    """Made-up texts, many longer than a chunk, with runs that hide the borders between chunks."""
    r = random.Random(3)
    parts = ["it's", "we'll", " ", "  ", "\n\n", "\t", "don't 12", "é", "漢字", "、", "x" * 900, " " * 1500, "7" * 3000,
             "...", "<|endoftext|>", " ", "\x1c", "Ƛ", "\U0001f600", "á", "\x00", " 'R"]
    texts = [None, "", " ", "\n", "plain text", *parts, "a" * 300_000, " " * 200_000 + "x", "it's " * 40_000,
             "w " * (CHUNK // 2), "w" * (CHUNK + OVERLAP), "w" * (CHUNK + OVERLAP + 1), "\n\n b" * 50_000]
    texts += ["".join(r.choices(parts, k=r.choice([5, 400, 2000]))) for _ in range(30)]
    docs = docs_of([(i // 2, t) for i, t in enumerate(texts)]).selectExpr("*", "1 AS row", "2 AS at", "3 AS ids")
    rows = encode(docs).withColumn("bytes", decoded(F.col("ids"))).collect()
    own = library()
    want = sorted((i // 2, own.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert sorted((x.doc_id, x.ids, bytes(x.bytes)) for x in rows) == want
    assert encode(docs.limit(0)).count() == 0


def test_longer_than_the_library_can_split(docs_of):
    text = "x" + " " * 1_500_000 + "y"
    row = encode(docs_of([(None, text)])).withColumn("bytes", decoded(F.col("ids"))).first()
    assert row.doc_id is None and bytes(row.bytes).decode() == text


def test_hashes_of_a_table(spark, small_dir):
    own, rows = library(), {x.doc_id: x for x in encoded_documents(spark, small_dir).collect()}
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    assert len(rows) == len(texts)
    for t in texts:
        ids = own.encode_ordinary(t.text or "")
        assert tuple(rows[t.doc_id]) == (t.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                         hashlib.sha256((t.text or "").encode()).hexdigest())
