import random

from furrow.llm import toxicity


def made_up_rows(n, seed):
    """Made-up texts; a few invented swear words stand in one sentence of the toxic ones."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcde") for _ in range(2))
    for _ in range(n):
        sentences = [[word() for _ in range(r.randint(3, 9))] for _ in range(r.randint(1, 12))]
        toxic = int(r.random() < 0.3)
        if toxic:
            r.choice(sentences).insert(1, r.choice(["Grumbo", "zorfle"]))
        yield ". ".join(map(" ".join, sentences)) + ".", toxic


def test_finds_documents_and_sentences():
    model = toxicity.train(made_up_rows(600, 1))
    right = 0
    for text, toxic in made_up_rows(300, 2):
        score, sentences = model.score(text)
        right += (score >= 0.5) == toxic
        for s in sentences:
            assert toxic and any(w in text[s["start"]:s["end"]] for w in ("Grumbo", "zorfle"))
    assert right >= 295


def test_held_out_documents(spark, data_root):
    """On labelled documents that no model saw, nearly all toxic ones rank above the others."""
    folder = f"{data_root}/sf0.1"
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    yes, no = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    above = sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / len(yes) / len(no)
    assert above >= 0.9
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(no)


def test_odd_rows(docs_of, spark):
    model = toxicity.train([])
    rows = [(1, None), (1, ""), (None, "İİ grumbo. x"), (2, "...")]
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs_of(rows), model).collect())
    assert toxicity.score_toxicity(docs_of([]), model).count() == 0
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert toxicity.train_on(docs_of(rows), none).weights == {}
