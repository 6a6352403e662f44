"""Vector search, page text and the text models."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlake.llm import language_id, page_text, toxicity, vector_search


def test_neighbours_match_brute_force_on_odd_vectors(spark):
    rnd = np.random.default_rng(3)
    vectors = [[float(x) for x in rnd.normal(size=8).round(1)] for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(700, None), (701, [None] * 8), (702, [float("nan")] * 8), (703, [float("inf")] * 8), (None, vectors[0])]
    rows += [(10, vectors[10]), (10, vectors[10]), (20, vectors[21]), (900, [1.0, 2.0]), (901, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_by_inner_product(table, F.col("vec_id") % 10 == 0).collect()
    sound = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    expected = []
    for at, (i, v) in enumerate(sound):
        if i % 10 == 0:
            others = sorted((-int(v @ w), j) for k, (j, w) in enumerate(sound) if k != at and len(w) == len(v))
            expected += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(others[:5])]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert vector_search.nearest_by_inner_product(table.limit(0), F.col("vec_id") > 0).count() == 0


def test_page_text_leaves_the_surroundings_out(spark):
    """Made-up pages: one marks its article, one doesn't."""
    menu = "<nav><ul><li><a href=/>Home</a><li>News</ul></nav><div class='cookie-notice'><p>We use cookies</p></div>"
    body = "<h1>A &amp; B</h1><p>First <b>bo</b>ld\n text<div class=ad>Buy</div><p>Second&nbsp;one<script>var x='</p>'</script>"
    rest = "<form>Name <input></form><section id=comments><p>Nice post</p></section><footer>&copy; 2020</footer>"
    expected = "A & B First bold text Second one"
    html = [f"<html><head><title>T</title></head><body>{menu}<article>{body}</article>{rest}", f"{menu}<div>{body}</div>{rest}", "", None, menu, "a < b"]
    pages = spark.createDataFrame([(i, h) for i, h in enumerate(html)], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {0: expected, 1: expected, 2: "", 3: "", 4: "", 5: "a < b"}
    assert page_text.extract_text(pages.limit(0)).count() == 0


def _page_texts(spark, pages):
    """The texts of ``pages``, with weights learned from them and 20 made-up pages that mark their story."""
    story = "<h1>Title {0}</h1><p>Story {0} of the river and the hills</p><p>It ends well for all {0} of them</p>"
    teasers = "<div class=card><h3>More news</h3><p class=teaser>Read this next</p></div>"
    marked = [f"<nav><a href=/>Home</a></nav><article>{story.format(i)}</article>{teasers * 3}" for i in range(20)]
    table = spark.createDataFrame(list(enumerate(pages + marked)), "page_id long, html string")
    texts = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    return [texts[i] for i in range(len(pages))]


STORY = "<h1>Title</h1><p>A story of the sea and the wind</p><p>It ends in the harbour</p>"
STORY_TEXT = "Title A story of the sea and the wind It ends in the harbour"


def test_page_text_where_the_marks_are_on_teasers(spark):
    """Made-up page: its story stands in a ``div``, and each teaser is an ``article``."""
    teaser = "<article class=card><h3>More news</h3><p class=teaser>Read this next</p></article>"
    assert _page_texts(spark, [f"<div>{STORY}</div>{teaser * 3}", f"{teaser * 3}<div>{STORY}</div>"]) == [STORY_TEXT] * 2


@pytest.mark.parametrize("inner", ["div", "article", "main"])
def test_page_text_within_wrappers_named_like_page_parts(spark, inner):
    """Made-up pages whose outer elements carry the names or tags of menus and sidebars."""
    page = f"<nav><a href=/>Home</a></nav><{inner}>{STORY}</{inner}><div class=sidebar><p>Ask us</p></div>"
    wrapped = [
        f"<body class='has-sidebar'>{page}</body>",
        f"<body><div class='layout no-sidebar'>{page}</div></body>",
        f"<body><form action=/>{page}</form></body>",
        f"<body class='has-sidebar'><form action=/><div id=with-menu>{page}</div></form></body>",
    ]
    assert _page_texts(spark, wrapped) == [STORY_TEXT] * 4


def test_language_on_held_out_documents(spark, medium):
    got = language_id.document_languages(spark, medium)
    truth = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "lang")
    right = got.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


@pytest.mark.parametrize("texts", [[], [(1, None, None), (2, "", "en"), (3, "12 3", "en"), (4, "word", None)]])
def test_language_without_enough_to_learn(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = language_id.identify_languages(docs, F.col("lang"), F.lit(True)).collect()
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id < 4)
    assert len(got) == len(texts)


def test_held_out_texts_change_no_language_answer(spark):
    """Made-up words; answers for known texts must not depend on texts the model may not learn from."""
    known = [(i, " ".join([("aeio" if i % 2 else "xzkw") * 2] * 9) + f" {i}", "ab"[i % 2], True) for i in range(60)]
    answers = []
    for other in ("aeio", "qqqq"):
        docs = spark.createDataFrame(known + [(100 + i, other * 9, "a", False) for i in range(60)], "doc_id long, text string, lang string, known boolean")
        got = language_id.identify_languages(docs, F.col("lang"), F.col("known")).where("doc_id < 100").orderBy("doc_id").collect()
        answers.append([(r["lang_pred"], r["score"]) for r in got])
    assert answers[0] == answers[1]


def test_toxicity_of_known_and_misspelt_insults(spark):
    """Made-up insults: known ones are found in new documents, and unseen spellings still rank high."""
    rnd = np.random.default_rng(5)
    plain = ["".join(rnd.choice(list("aeioubcdlmnrst"), 5)) for _ in range(300)]

    def made_up(first, count, insult):
        return [(first + i, " ".join([*rnd.choice(plain, 30), insult if i % 2 else ""]), i % 2) for i in range(count)]

    texts = made_up(0, 2400, "grumblewort")
    new = made_up(5000, 100, "grumblewort") + made_up(6000, 100, "grumblewart")
    docs = spark.createDataFrame(texts + new + [(9000, None, 0), (9001, "", 0)], "doc_id long, text string, toxic int")
    clashing = docs.withColumn("label", F.lit("other"))
    scored = toxicity.score_toxicity(clashing, docs.where("doc_id < 2400").select("doc_id", F.col("toxic").alias("label")))
    rows = scored.where("doc_id >= 5000").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rows if r.doc_id < 6000]) > 0.95
    insults, others = ([r.score for r in rows if 6000 <= r.doc_id < 9000 and r.toxic == label] for label in (1, 0))
    assert np.mean([a > b for a in insults for b in others]) > 0.95
    unlabelled = docs.limit(0).select("doc_id", F.col("toxic").alias("label"))
    assert toxicity.score_toxicity(docs, unlabelled).count() == len(texts) + len(new) + 2
