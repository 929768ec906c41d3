"""Mixing, resampling, toxicity, nearest vectors and page text on small made-up rows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from threadlens.llm import html_text, importance, mixing, nearest, toxicity


def water_fill(sizes, weights, budget, most):
    """Share out step by step, as the definition says."""
    total, full, level = budget * sum(sizes.values()), set(), 0
    while len(full) < len(sizes):
        rest = [s for s in sizes if s not in full]
        level = (total - sum(most * sizes[s] for s in full)) / sum(weights[s] for s in rest)
        over = {s for s in rest if level * weights[s] > most * sizes[s]}
        if not over:
            break
        full |= over
    return {s: most * sizes[s] if s in full else level * weights[s] for s in sizes}


def test_mix(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "a", "a", "b", "é", "z", None]), "w " * rnd.randrange(1, 20)) for i in range(4000)]
    rows += [(9000, "a", None), (9001, "empty", ""), (None, "b", "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(s for s in sizes if s is not None) + [None]
    want = water_fill(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    of = {r[0]: r[1] for r in rows}
    got = mixing.mix_shares(docs).collect()
    taken = {}
    for r in got:
        assert math.isclose(r.target, want[of[r.doc_id]], abs_tol=1e-6) and r.taken <= 2 * r.size
        taken[of[r.doc_id]] = taken.get(of[r.doc_id], 0) + r.taken
    assert all(abs(taken[s] - want[s]) <= 20 for s in sizes)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in got)
    assert mixing.mix_shares(docs.limit(0)).count() == 0


def test_resample_keeps_what_resembles_good_text(spark):
    rnd = random.Random(5)
    text = lambda words: " ".join(rnd.choices(words, k=40))
    good, junk = [f"good{i}" for i in range(50)], [f"junk{i}" for i in range(50)]
    rows = [(i, text(good if i % 2 else junk)) for i in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance.resample(docs, docs.filter("doc_id % 2 = 1 and doc_id < 100"), 0.5).collect()
    assert len(got) == 602 and sum(r.kept for r in got) == 301
    assert sum(r.kept for r in got if r.doc_id % 2 and r.doc_id < 900) >= 295
    assert importance.resample(docs.limit(0), docs, 0.5).count() == 0


def test_toxicity_tolerates_gaps_and_insertions(spark):
    # Invented words stand for insults and for ordinary text.
    rnd = random.Random(6)
    part = ["re", "ti", "on", "an", "ed", "th", "er", "in", "al", "ou"]
    word = lambda: "".join(rnd.choices(part, k=rnd.randrange(1, 5)))
    insults = ["blixgurk", "zwompfig", "krachvum"]
    texts, labels = [], []
    for i in range(400):
        words, toxic = [word() for _ in range(40)], i % 4 == 0
        for _ in range(2 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(insults))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    model = toxicity.fit(texts[:300], labels[:300])
    shared = spark.sparkContext.broadcast(model)
    odd = ["you blix-gurk and blixxgurk", "b l i x g u r k zwomp.fig", None, "", "an on " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts[300:] + odd)), "i long, text string")
    score = {r.i: r.s for r in docs.select("i", toxicity.toxicity_score(F.col("text"), shared).alias("s")).collect()}
    right = sum((score[i] >= 0.7) == bool(label) for i, label in enumerate(labels[300:]))
    assert right >= 98 and min(score[100], score[101]) > 0.5 and max(score[102], score[103], score[104]) < 0.5
    assert toxicity.fit(["a b"], [0]).probability(np.array([0.0]), np.array([0.0]))[0] < 0.5


def invented_labelled_texts():
    """Invented words stand for insults and for ordinary text; a quarter of the texts has insults."""
    rnd = random.Random(9)
    part = ["re", "ti", "on", "an", "ed", "th", "er", "in", "al", "ou"]
    texts = [["".join(rnd.choices(part, k=rnd.randrange(1, 5))) for _ in range(40)] for _ in range(400)]
    for words in texts[::4]:
        words[5:5] = rnd.choices(["blixgurk", "zwompfig", "krachvum"], k=2)
    return texts, [int(i % 4 == 0) for i in range(400)]


def probabilities(model, texts):
    best = np.array([toxicity._two_largest(model.margins(list(toxicity.strings_of(t)))) for t in texts])
    return model.probability(best[:, 0], best[:, 1])


def test_toxicity_remembers_few_strings_within_one_batch(monkeypatch):
    monkeypatch.setattr(toxicity, "REMEMBERED", 1_000)
    model = toxicity.Model(np.ones(toxicity._CODES**3, np.float32), 0.0)
    texts = [f"first{i} second{i} third{i}" for i in range(4_000)]
    scores = model.scores(pa.array(texts)).to_pylist()
    assert len(model.known) <= 1_000 + 3 * toxicity.TEXTS_AT_ONCE
    assert scores[::500] == pytest.approx([model.scores(pa.array([t]))[0].as_py() for t in texts[::500]])


def test_toxicity_of_insults_written_apart():
    texts, labels = invented_labelled_texts()
    model = toxicity.fit([" ".join(words) for words in texts], labels)
    apart = ["an bli xgu rk on zwom pfig", "b  l  i  x  g  u  r  k ou  z  w  o  m  p  f  i  g", "k r a c h v u m. b l i x g u r k!",
             "k - r - a - c - h - v - u - m, z - w - o - m - p - f - i - g"]
    assert min(probabilities(model, apart)) > 0.7
    assert max(probabilities(model, ["an on the re in al", "t h e r e  o n", " ".join(texts[1])])) < 0.5
    assert {"scum", "idiot"} <= toxicity.strings_of("S c u m. An id iot") and "idiot" in toxicity.strings_of("i - d - i - o - t")


def test_toxicity_of_insults_that_a_clean_text_quotes():
    texts, labels = invented_labelled_texts()
    texts[1][7:7] = ["blixgurk", "zwompfig", "krachvum"]
    model = toxicity.fit([" ".join(words) for words in texts], labels)
    assert min(probabilities(model, ["an blixgurk on krachvum", "zwompfig re zwomp-fig"])) > 0.7
    assert max(probabilities(model, [" ".join(words) for words in texts[2:4]])) < 0.5


def test_nearest(spark):
    rnd = np.random.default_rng(8)
    x = rnd.normal(size=(1500, 16)).round(3)
    x[100:400] = x[100]  # one vector many times: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for q in range(0, 1500, 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        own = got[got.query_id == q].sort_values("rank")
        assert np.allclose(own.score, score[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 750 and set(got.query_id) == set(range(0, 1500, 20))
    assert nearest.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_scan_gives_candidates_up_early():
    """Vectors around many centres, in over 100 lists: the nearest are found although most of the rest is not read."""
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(500, 48))[rnd.integers(0, 500, 60_000)] + 0.5 * rnd.normal(size=(60_000, 48))
    index = nearest.Index(x[:20_000], float(np.linalg.norm(x, axis=1).max()), 110, k=10)
    points = index.place(x)
    own_list = index.order(points)[:, 0]
    asked = np.arange(0, 60_000, 1500)
    placed = index.place_queries(x[asked])
    hits = read = whole = 0
    for q, at, turns in zip(asked, placed, index.order(placed)):
        found, bound = np.empty(0, np.int64), np.inf
        for turn in turns[: index.probes]:
            members = np.flatnonzero(own_list == turn)
            keep, blocks = nearest.scan(at, nearest.column_blocks(points[members]), index.limits, 11, bound)
            read, whole = read + blocks, whole + len(members) * len(index.limits)
            found = np.union1d(found, members[keep[members[keep] != q]])
            if len(found) >= 10:
                bound = index.bounds(np.sort(x[found] @ x[q])[-10:-9], x[q : q + 1])[0]
        score = x @ x[q]
        score[q] = -np.inf
        best = np.argsort(-score)[:10]
        hits += len(set(best) & set(found[np.argsort(-score[found])[:10]]))
    assert hits >= 0.9 * 10 * len(asked)
    assert read < 0.5 * whole


@pytest.mark.parametrize("article", [True, False])
def test_page_text(spark, article):
    # Pages made up for this test: with an article, or with plain boxes that only the template tells apart.
    tag = "article" if article else "div"
    body = f"<{tag}><h1>T{{0}}</h1><p>Text &amp; <b>more</b>\n {{0}}<p>End</{tag}>"
    page = ("<html><head><title>x</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='box'><span>Site"
            "<i>!</i></span></div>" + body + "<div class='comments'>hi</div><footer>(c)</footer>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(40)] + [(90, None, None), (91, "http://b.example/", "plain < text")]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # Outside an article, a paragraph that all pages share is template too.
    assert got[7] == "T7\nText & more 7" + "\nEnd" * article
    assert got[90] == "" and got[91] == "plain < text"


@pytest.mark.parametrize("html, text", [
    ("<form id=f><div class='header'>Site</div><p>Main text of the page</form>", "Main text of the page"),
    ("<div class='content no-sidebar'><p>Main text</div>", "Main text"),
    ("<div class='page-header-fixed'><nav>Home</nav><p>Main text</div>", "Main text"),
    ("<div class='search'><article><h2 id='related-work'>Related work</h2><p>Main text</article></div>", "Related work\nMain text"),
    ("<main><div class='search'><article>Main text</article></div></main>", "Main text"),
    ("<article><header><h1>Title</h1></header><p>Text<div class='share'>Send</div></article>", "Title\nText"),
    ("<main><p>Text<div class='comments-area'><article class='comment-body'>Hi</article></div></main>", "Text"),
    ("<article><p>Text</article><div id=comments><article class='comment-body'>Hi</article></div>", "Text"),
    ("<main><p>Text</main><aside><article>Teaser</article></aside><div class='site-footer'>(c)</div>", "Text"),
])
def test_names_hide_furniture_but_not_the_main_text(html, text):
    # Pages made up for this test.
    assert "\n".join(block for block, *_ in html_text.read_page(html).blocks) == text


def test_template_is_counted_in_articles_and_on_large_hosts(spark):
    # Pages made up for this test. A tenth of the host's pages without an article have one box in common.
    def page(i):
        if i % 2:
            box = "<div><p>Part of a series</div>" if i % 10 == 1 else ""
            return f"<div><h1>T{i}</h1><p>Text {i}</div>{box}"
        return f"<div><p>Main text {i}</div><article><p>Teaser {i}<div>Our <b>letter</b></div></article>"
    rows = [(i, "http://a.example/x", page(i)) for i in range(300)]
    got = {r.page_id: r.text for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i}\nText {i}" if i % 2 else f"Main text {i}\nTeaser {i}" for i in range(300)}
