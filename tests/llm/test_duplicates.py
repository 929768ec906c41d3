"""Exact and near duplicates against plain definitions, with NULLs, empty texts, repeated rows and clashing columns."""

import random
import re

import pytest

import corpus_pipeline
from threadlens.llm.content_sort import drop_equal_texts, equal_text_groups
from threadlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, node string, kept int"


def made_up_documents():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(120)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  two"), (6, "one two three")]
    for i in range(40):  # near copies of one text
        copy = list(base)
        copy[rnd.randrange(120)] = word()
        rows.append((10 + i, " ".join(copy)))
    sentence = [word() for _ in range(6)]
    for i in range(60):  # copies edited too much to be near the text itself, though some are near each other
        copy = list(base)
        for _ in range(4):
            copy[rnd.randrange(120)] = word()
        if i % 3:
            at = 20 * (i % 5)
            copy[at:at] = sentence
        rows.append((500 + i, " ".join(copy)))
        if i % 4 == 0:
            copy[rnd.randrange(len(copy))] = word()
            rows.append((600 + i, " ".join(copy)))
    rows += [(100 + i, " ".join(base)) for i in range(60)] + [(200, "\n".join(base) + " "), (None, " ".join(base))]
    rows += [(300 + i, " ".join(word() for _ in range(30))) for i in range(30)]
    rows += [(400, "x" * 300_000), (401, "x" * 300_000 + "y"), (402, " ".join(base * 200)), (4, "one two")]
    return [(i, t, "n", 5) for i, t in rows]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)


def test_equal_texts(docs):
    groups = {}
    for i, text, *_ in made_up_documents():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
    want = sorted((str(None if none else i), str(None if min(g)[1] else min(g)[2]), len(g)) for g in groups.values() for _, none, i in g)
    got = equal_text_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    kept = drop_equal_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_hot_text_is_cut_and_put_together(spark):
    rows = [(i, "same text") for i in range(3000)] + [(5000 + i, f"text {i}") for i in range(50)]
    got = equal_text_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.group_size for r in got if r.doc_id < 3000} == {3000} and sum(r.kept for r in got) == 51
    assert {r.keep_id for r in got if r.doc_id < 3000} == {0}


def test_near_duplicates(docs):
    rows = [(i, shingle_set(t)) for i, t, *_ in made_up_documents()]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, (_, x) in enumerate(rows):
        for b in range(a):
            y = rows[b][1]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                parent[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[root(k)] = min(least.get(root(k), 10**9), 10**9 if i is None else i)
    want = sorted((str(i), len(s), str(i if not s else least[root(k)])) for k, (i, s) in enumerate(rows))
    got = near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({root(k) for k in range(len(rows))})


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for job in (equal_text_groups, drop_equal_texts, near_duplicate_groups, drop_near_duplicates):
        assert job(nothing).count() == 0


def test_corpus_keeps_one_of_texts_that_are_four_fifths_similar(spark):
    # 100 runs of five words each; the first two texts share 90 of 110, the third shares 86 of 114 with each.
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:104 - n] + [f"{mark}{i}" for i in range(n)]) for n, mark in ((0, ""), (10, "x"), (14, "y"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_similar(spark, docs, "").collect()} == {0, 2}
