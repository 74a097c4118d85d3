import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furrow.llm import packing
from furrow.llm.packing import Limits, pack

ODD = [None, "", " ", "\n\n", "Hello, World.", "it's what's 'twas 3.14,15 x.. ?, .", "Éa é ÀÉ. éa,  b\tc\r\nd",
       "<|endoftext|> Σίγμας ΣΑΣ. क़ क़ İstanbul", "word " * 9000, "a" * 5000, "　日本語、テスト。 x,y a, b. C."]


def check(rows, texts, limits):
    """Every token of every text stands in one piece, and every sequence keeps its limits."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(docs[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) <= limits.tokens
        assert len(own) <= limits.segments
        assert sum(r.loss_tokens for r in own) <= limits.loss_tokens
    return [sum(r.length for r in s) for s in sequences.values()]


def test_every_token_once_and_no_padding(docs_of):
    texts = ODD + [f"text {i} " * (i * 37 % 900) for i in range(150)]
    sizes = check(pack(docs_of(list(enumerate(texts)))).collect(), texts, Limits())
    assert all(n & (n - 1) == 0 for n in sizes)


def test_three_limits_with_prompts(docs_of):
    limits = Limits(tokens=256, segments=5, loss_tokens=100)
    texts = [f"reply {i} " * (i * 13 % 60) for i in range(200)]  # made up for the test
    docs = docs_of(list(enumerate(texts))).withColumn("ask", F.lit("please answer this "))
    rows = pack(docs, limits=limits, prompt="ask").collect()
    check(rows, ["please answer this " + t for t in texts], limits)
    assert sum(r.doc_tokens - 3 for r in rows if r.start == 0) == sum(r.loss_tokens for r in rows)


def test_empty_table(docs_of):
    assert pack(docs_of([])).count() == 0


def encoder():
    return packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_plain_words_skip_the_whole_tokenizer(monkeypatch):
    own = encoder()
    own.encode([b", !!"])
    monkeypatch.setattr(own.known, "_whole", lambda word: pytest.fail(f"{word} went through every step"))
    text = "Seeding depth, été maïs!! straße"
    assert own.encode([text.encode()]) == encoder().encode([text.encode()])


def test_ids_stay_right_when_the_word_memory_is_full(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 5)
    own, texts = encoder(), [(t or "") for t in ODD]
    for _ in range(2):
        for text, ids in zip(texts, own.encode([t.encode() for t in texts])):
            whole = own.known.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == whole
