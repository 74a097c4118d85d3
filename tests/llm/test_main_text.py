"""Main text of web pages: parsing by hand-written pages, accuracy on held-out layouts."""

import random

import numpy as np
import pytest

from furrow.llm.main_text import Features, Tagger, extract_main_text, train
from furrow.llm.page_blocks import blocks, made_up_page

WORDS = ("The river rose again in spring. Nobody had expected it! Old maps show two bridges, not one. "
         "Repairs will take years. Was it worth the cost? The council will meet on Monday; few will come. Fish returned.")
SENTENCES = [s + "." for s in WORDS.split(". ")]


@pytest.fixture(scope="module")
def tagger():
    return train(SENTENCES, pages=900)


def test_blocks_decode_text_and_drop_markup():
    page = ("<p>a&amp;b &lt;i> c<b>d</b>e<br>f \n g<!-- no <p> --><script>if (a<b) '<p>'</script>"
            "<P class='x > y' id=mainText>2nd&nbsp;one<ul><li>x<li>y</ul>tail</table><a href=\"a>b\">li</a>nk &am")
    got = blocks(page)
    assert [b.text for b in got] == ["a&b <i> cde f g", "2nd one", "x", "y", "tail", "link &am"]
    assert got[1].path == ("p", ".main", ".text")
    assert got[3].path[-1] == "li" and "li" not in got[5].path and 0.1 < got[5].linked < 0.3
    assert blocks("") == [] and blocks("<") == blocks("<") and [b.text for b in blocks("1 < 2 <p")] == ["1 < 2"]


def test_slopes_match_small_steps():
    rng = random.Random(2)
    pages = [made_up_page(rng, SENTENCES) for _ in range(3)]
    x, labels = Features([blocks(p) for p, _ in pages]), np.array([v for _, own in pages for v in own], float)
    tagger = Tagger(3)
    tagger.weights = {n: w.astype(float) for n, w in tagger.weights.items()}

    def loss():
        odds = tagger.forward(x)[0]
        return np.mean(np.logaddexp(0, odds) - labels * odds)

    for name, slope in tagger.slopes(x, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights = tagger.weights[name]
        weights[at] += 0.01
        up = loss()
        weights[at] -= 0.02
        down = loss()
        weights[at] += 0.01
        assert (up - down) / 0.02 == pytest.approx(slope[at], rel=0.05, abs=1e-5), name


def test_held_out_layouts(tagger):
    rng = random.Random(77)
    pages = [made_up_page(rng, SENTENCES) for _ in range(300)]
    got = tagger.main_blocks([blocks(p) for p, _ in pages])
    right = [a == bool(b) for g, (_, own) in zip(got, pages) for a, b in zip(g, own)]
    assert np.mean(right) > 0.98


def test_pages_with_odd_rows(spark, tagger):
    body = "".join(f"<p>{s}</p>" for s in SENTENCES)
    page = ("<html><head><title>Rivers</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            f"<article><h1>Rivers</h1>{body}</article><footer>&copy; 2024</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page), (1, "u", page), (2, None, None), (None, "", ""), (3, "u", "<nav>")],
                                 "page_id long, url string, html string").selectExpr("*", "url text")
    got = sorted(map(tuple, extract_main_text(rows, tagger).collect()), key=str)
    text = "\n\n".join(["Rivers", *SENTENCES])
    assert got == sorted([(1, "u", text), (1, "u", text), (2, None, ""), (None, "", ""), (3, "u", "")], key=str)
    assert extract_main_text(rows.limit(0), tagger).count() == 0
