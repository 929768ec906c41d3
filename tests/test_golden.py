import math

import pytest

from threadlens.plans.models import Forum
from tests.fixtures import golden


@pytest.fixture(scope="module")
def forum(spark):
    posts, comments = golden(spark)
    return Forum(posts, comments)


def test_scores(forum):
    got = {r["id"]: r for r in forum.scored_submissions().collect()}
    expected = {
        "a": (1, 0, -0.5, -2, 0, 0, 0), "b": (1, 2, -0.5, -1, 0, 0.5, 0.25),
        "c": (1, 4, -0.5, 0, 0, 1, 0.5), "d": (3, 4, 0, 0, 0.5, 1, 0.75),
        "e": (5, 4, 0.5, 0, 1, 1, 1), "f": (5, 4, 0.5, 0, 1, 1, 1), "g": (5, 4, 0.5, 0, 1, 1, 1),
    }
    cols = ["upvotes_capped", "n_comments_capped", "upvotes_rescaled", "n_comments_rescaled",
            "upvotes_minmax", "n_comments_minmax", "score_adjusted"]
    for pid, values in expected.items():
        row = got[f"t3_{pid}"]
        for c, v in zip(cols, values):
            assert row[c] == pytest.approx(v), (pid, c)
    assert all(got["t3_h"][c] is None for c in cols)


def test_thread_tfidf(forum):
    got = {(r["submission_id"], r["word"]): r for r in forum.thread_tfidf().collect()}
    expected = {
        ("d", "kafka"): (10 / 40, 2, math.log(2)), ("d", "spark"): (20 / 40, 2, math.log(2)),
        ("e", "airflow"): (29 / 31, 1, math.log(4)), ("e", "spark"): (2 / 31, 2, math.log(2)),
        ("h", "duckdb"): (1 / 40, 1, math.log(4)), ("h", "kafka"): (39 / 40, 2, math.log(2)),
    }
    assert set(got) == {(f"t3_{d}", w) for d, w in expected}
    for (d, w), (tf, dfw, idf) in expected.items():
        row = got[(f"t3_{d}", w)]
        assert row["tf"] == pytest.approx(tf)
        assert row["docs_with_word"] == dfw
        assert row["idf"] == pytest.approx(idf)
        assert row["tfidf"] == pytest.approx(tf * idf)


def test_vocabulary(forum):
    got = {r["word"]: (r["docs_with_word"], r["word_score"]) for r in forum.vocabulary().collect()}
    assert got == {"airflow": (1, 1.297), "duckdb": (1, None), "kafka": (2, 0.26), "spark": (2, 0.305)}


def test_thread_tfidf_per_community_equals_global_for_one_community(forum):
    one = {(r["submission_id"], r["word"]): r["tfidf"] for r in forum.thread_tfidf().collect()}
    per = {(r["submission_id"], r["word"]): r["tfidf"]
           for r in forum.thread_tfidf(group=("subreddit",)).collect()}
    assert one.keys() == per.keys()
    for k in one:
        assert per[k] == pytest.approx(one[k])
