"""Taking the main text out of web pages with a recurrent network over their blocks.

A page is a sequence of blocks, each described by the names of the elements around it, its
words (both hashed to learnt vectors) and a few numbers. A bidirectional LSTM reads the
sequence, so what stands before and after decides with it whether a block belongs to the
article. It is trained on made-up pages of many layouts, whose labels are known.
"""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.page_blocks import Block, blocks, made_up_page
from furrow.llm.texts import in_small_batches, table

# Pages whose sentences fill the made-up ones; they are the first by a hash of the id.
SAMPLE_PAGES = 200
TRAINING_PAGES = 1600
STATES = 16
NAME_VECTORS, WORD_VECTORS = (1024, 16), (2048, 8)
SHRINK = 1e-4  # pull of the word vectors towards nothing
# Pages that the network reads side by side.
ABREAST = 256


def numbers(block: Block) -> tuple[float, ...]:
    """Length, linked share, share of punctuation and digits, and whether it ends a sentence."""
    text, n = block.text, len(block.text)
    return (min(np.log1p(n) / 8, 1.5), block.linked, text.count(" ") / n, sum(map(text.count, ".,;:!?")) / n * 10,
            float(text[-1] in ".!?:\"”»"), 1.0)


def _bags(rows: list[list[int]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flat vector numbers, the row of each, and how many each row has."""
    count = np.fromiter(map(len, rows), np.int64, len(rows))
    return (np.fromiter((i % size for r in rows for i in r), np.int64, count.sum()),
            np.repeat(np.arange(len(rows)), count), np.maximum(count, 1)[:, None])


class Features:
    """Blocks of several pages, laid out by step and page; padding comes last in both directions."""

    def __init__(self, pages: list[list[Block]], forget: random.Random | None = None):
        each = [b for p in pages for b in p]
        paths = [b.path if forget is None else [n for n in b.path if forget.random() > 0.03] for b in each]
        self.names = _bags([[crc32(n.encode()) for n in p] for p in paths], NAME_VECTORS[0])
        # Half of the words, so that no rare one decides alone.
        known = (lambda w: True) if forget is None else (lambda w: forget.random() < 0.5)
        self.words = _bags([[crc32(w.encode()) for w in dict.fromkeys(b.text.lower().split()) if known(w)] for b in each],
                           WORD_VECTORS[0])
        self.numbers = np.array([numbers(b) for b in each], np.float32).reshape(len(each), 6)
        length = np.array([len(p) for p in pages], np.int64)
        self.page = np.repeat(np.arange(len(pages)), length)
        self.step = np.arange(len(each)) - np.repeat(np.cumsum(length) - length, length)
        self.back = length[self.page] - 1 - self.step
        self.shape = (int(length.max(initial=0)), len(pages))


class Tagger:
    """The network: hashed vectors, one LSTM for each direction, and a logistic output."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        width = NAME_VECTORS[1] + WORD_VECTORS[1] + 6
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {"names": draw(*NAME_VECTORS) * 8, "words": draw(*WORD_VECTORS), "input": draw(2, width, 4 * STATES),
                        "state": draw(2, STATES, 4 * STATES), "bias": np.zeros((2, 1, 4 * STATES), np.float32),
                        "output": draw(2 * STATES, 1)[:, 0], "level": np.zeros(1, np.float32)}
        self.weights["bias"][:, :, STATES:2 * STATES] = 1  # remember at first

    def forward(self, x: Features):
        """Log odds that each block is main text, and what the backward pass needs."""
        w = self.weights

        def mean(vectors: np.ndarray, bag) -> np.ndarray:
            which, row, count = bag
            out = np.zeros((len(count), vectors.shape[1]), np.float32)
            held = np.flatnonzero(np.diff(row, prepend=-1))
            if len(held):
                out[row[held]] = np.add.reduceat(vectors[which], held, axis=0)
            return out / count

        each = np.concatenate((mean(w["names"], x.names), mean(w["words"], x.words), x.numbers), 1).astype(np.float32)
        steps, pages = x.shape
        read = np.zeros((steps, 2, pages, each.shape[1]), np.float32)
        read[x.step, 0, x.page] = each
        read[x.back, 1, x.page] = each
        gates = read @ w["input"] + w["bias"]
        state = np.zeros((2, pages, STATES), np.float32)
        cell, trace = state, []
        states = np.zeros((steps, 2, pages, STATES), np.float32)
        for t in range(steps):
            z = gates[t] + state @ w["state"]
            s = 1 / (1 + np.exp(-z[..., :3 * STATES]))
            new = np.tanh(z[..., 3 * STATES:])
            before, cell = cell, s[..., STATES:2 * STATES] * cell + s[..., :STATES] * new
            bent = np.tanh(cell)
            trace.append((state, before, s, new, bent))
            states[t] = state = s[..., 2 * STATES:] * bent
        both = np.concatenate((states[x.step, 0, x.page], states[x.back, 1, x.page]), 1)
        return both @ w["output"] + w["level"], (each, read, trace, both)

    def slopes(self, x: Features, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean logistic loss by all weights."""
        w = self.weights
        odds, (each, read, trace, both) = self.forward(x)
        error = ((1 / (1 + np.exp(-odds)) - labels) / len(labels)).astype(np.float32)
        out = {"output": both.T @ error, "level": error.sum(keepdims=True), "state": np.zeros_like(w["state"])}
        steps, pages = x.shape
        pull = np.zeros((steps, 2, pages, STATES), np.float32)
        back = error[:, None] * w["output"]
        pull[x.step, 0, x.page], pull[x.back, 1, x.page] = back[:, :STATES], back[:, STATES:]
        gates = np.zeros((steps, 2, pages, 4 * STATES), np.float32)
        d_state = d_cell = np.zeros((2, pages, STATES), np.float32)
        for t in reversed(range(steps)):
            state, before, s, new, bent = trace[t]
            write, keep, show = s[..., :STATES], s[..., STATES:2 * STATES], s[..., 2 * STATES:]
            d_state = d_state + pull[t]
            d_cell = d_cell + d_state * show * (1 - bent ** 2)
            gates[t] = np.concatenate((d_cell * new * write * (1 - write), d_cell * before * keep * (1 - keep),
                                       d_state * bent * show * (1 - show), d_cell * write * (1 - new ** 2)), 2)
            out["state"] += state.transpose(0, 2, 1) @ gates[t]
            d_state, d_cell = gates[t] @ w["state"].transpose(0, 2, 1), d_cell * keep
        out["bias"] = gates.sum((0, 2))[:, None]
        out["input"] = np.einsum("tdpi,tdpg->dig", read, gates, optimize=True)
        d_read = gates @ w["input"].transpose(0, 2, 1)
        d_each = d_read[x.step, 0, x.page] + d_read[x.back, 1, x.page]
        for name, bag, part in (("names", x.names, d_each[:, :NAME_VECTORS[1]]),
                                ("words", x.words, d_each[:, NAME_VECTORS[1]:NAME_VECTORS[1] + WORD_VECTORS[1]])):
            which, row, count = bag
            out[name] = np.zeros_like(w[name])
            np.add.at(out[name], which, (part / count)[row])
        return out

    def main_blocks(self, pages: list[list[Block]]) -> list[list[bool]]:
        """For each page, which of its blocks are main text."""
        out: list[list[bool]] = [[] for _ in pages]
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        for at in range(0, len(order), ABREAST):
            part = order[at:at + ABREAST]
            x = Features([pages[k] for k in part])
            for k, yes in zip(x.page.tolist(), (self.forward(x)[0] >= 0).tolist()):
                out[part[k]].append(yes)
        return out


def train(sentences: list[str], pages: int = TRAINING_PAGES, passes: int = 5, rate: float = 0.01,
          seed: int = 1) -> Tagger:
    """A tagger trained on made-up pages filled with the given sentences.

    Adam's step sizes are used, which shrink to nothing.
    """
    rng = random.Random(seed)
    sentences = sentences or ["Text."]
    made = [(blocks(p), labels) for p, labels in (made_up_page(rng, sentences) for _ in range(pages))]
    tagger, step, steps = Tagger(seed), 0, passes * -(-pages // 32)
    first, second = ({n: np.zeros_like(w) for n, w in tagger.weights.items()} for _ in range(2))
    for _ in range(passes):
        made.sort(key=lambda m: len(m[0]) + 5 * rng.random())
        parts = [made[k:k + 32] for k in range(0, len(made), 32)]
        rng.shuffle(parts)
        for part in parts:
            step += 1
            x = Features([p for p, _ in part], forget=rng)
            for n, slope in tagger.slopes(x, np.array([label for _, own in part for label in own], np.float32)).items():
                if n == "words":
                    slope += SHRINK * tagger.weights[n]
                first[n] = 0.9 * first[n] + 0.1 * slope
                second[n] = 0.99 * second[n] + 0.01 * slope ** 2
                size = np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-7
                tagger.weights[n] -= rate * (1 - step / (steps + 1)) * first[n] / (1 - 0.9 ** step) / size
    return tagger


def train_on(pages: DataFrame) -> Tagger:
    """A tagger whose training pages hold sentences of at most ``SAMPLE_PAGES`` of the given pages."""
    rows = pages.where("html IS NOT NULL").select("html").orderBy(
        F.xxhash64("page_id"), "page_id", "html").limit(SAMPLE_PAGES)
    sentences = (s.strip() for r in rows.toLocalIterator() for b in blocks(r.html) for s in b.text.split(". "))
    return train(sorted({s if s[-1] in ".!?" else s + "." for s in sentences if s}))


def extract_main_text(pages: DataFrame, tagger: Tagger) -> DataFrame:
    """page_id, url and the main text: blocks of the article in page order, parted by an empty line.

    Null and empty pages, and pages without an article, give an empty text. Ids and URLs may
    be null or repeated, further columns are ignored, and an empty table stays empty.
    """
    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        own = [blocks(h or "") for h in html.to_pylist()]
        return pa.array(["\n\n".join(b.text for b, yes in zip(p, main) if yes)
                         for p, main in zip(own, tagger.main_blocks(own))], pa.string())

    return in_small_batches(pages).select("page_id", "url", text("html").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = table(spark, data_dir, "pages")
    return extract_main_text(pages, train_on(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
