"""Versions, erased content, influence, retention, sites and phrases, worked out by hand on made-up rows."""

import math

import numpy as np
import pytest

from tests.fixtures import comment, post
from threadlens import schemas as S
from threadlens.operators import activity, histories, influence, phrases
from threadlens.sources.staging import WorkDir


def posts_of(spark, *rows):
    return spark.createDataFrame(list(rows), S.FETCHED_POST)


def comments_of(spark, *rows):
    return spark.createDataFrame(list(rows), S.FETCHED_COMMENT)


def test_versions_of_a_post(spark):
    at = lambda time, text, ups=1, **extra: post("p", ups, 0, True, "t", text, retrieved=time, **extra)
    df = posts_of(spark, at(10, "a"), at(10, "a"), at(20, "a", ups=9), at(30, "b"), at(40, "a"), at(50, None), at(60, None),
                  post("q", 1, 0, True, "t", "x", retrieved=5))
    got = histories.content_versions(df, ["id", "selftext", "author"]).collect()
    assert sorted((r.id, r.version, r.selftext, r.valid_from, r.valid_to) for r in got) == [
        ("p", 1, "a", 10, 30), ("p", 2, "b", 30, 40), ("p", 3, "a", 40, 50), ("p", 4, None, 50, None), ("q", 1, "x", 5, None)]


def test_deleted_content_leaves_every_fetch(spark, tmp_path):
    secret = {"author_fullname": "t2_x", "author_flair_text": "flair"}
    rows = [comment("a", "p", "secret one", retrieved=1, **secret), comment("a", "p", "secret one", retrieved=1, **secret),
            comment("a", "p", "[Removed]", retrieved=2, **secret),
            comment("b", "p", "stays", retrieved=1, **secret), comment("b", "p", "stays", retrieved=2, author="[deleted]"),
            comment("c", "p", "[deleted]", retrieved=1), comment("c", "p", "shown again [deleted]", retrieved=2, name=None)]
    work = WorkDir(spark, "test", str(tmp_path))
    once = work.write(histories.scrub(comments_of(spark, *rows), "body"), "once")
    got = {(r.id, r.retrieved_on): (r.body, r.author, r.author_fullname, r.author_flair_text) for r in once.collect()}
    assert got == {
        ("a", 1): ("[Removed]", "replier", "t2_x", "flair"), ("a", 2): ("[Removed]", "replier", "t2_x", "flair"),
        ("b", 1): ("stays", "[deleted]", None, None), ("b", 2): ("stays", "[deleted]", None, None),
        ("c", 1): ("[deleted]", "replier", None, None), ("c", 2): ("shown again [deleted]", "replier", None, None)}
    assert once.columns == S.names(S.FETCHED_COMMENT)
    assert sorted(map(str, histories.scrub(once, "body").collect())) == sorted(map(str, once.collect()))
    assert not any(b"secret" in f.read_bytes() for f in tmp_path.rglob("*.parquet"))


def test_influence_is_within_one_percent(spark):
    random = np.random.default_rng(7)
    edges = {(int(a), int(b)): int(n) for a, b, n in zip(random.zipf(1.6, 400) % 60, random.integers(0, 80, 400), random.integers(1, 9, 400)) if a != b}
    names = sorted({x for edge in edges for x in edge})
    share = np.zeros((len(names), len(names)))
    for (a, b), n in edges.items():
        share[names.index(b), names.index(a)] = n
    idle = share.sum(axis=0) == 0
    share[:, idle] = 1
    share /= share.sum(axis=0)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * share, np.full(len(names), 0.15 / len(names)))
    df = spark.createDataFrame([(str(a), str(b), n) for (a, b), n in edges.items()], "giver string, taker string, replies long")
    got = {r.author: r.influence for r in influence.author_influence(df, WorkDir(spark, "test")).collect()}
    assert set(got) == set(map(str, names)) and math.isclose(sum(got.values()), 1, rel_tol=1e-6)
    for name, value in zip(names, exact):
        assert got[str(name)] == pytest.approx(value, rel=0.01)
    none = influence.author_influence(df.limit(0), WorkDir(spark, "test"))
    assert none.collect() == []


def test_who_answers_whom(spark):
    posts = posts_of(spark, post("p", 1, 0, True, "t", "x", author="ann"))
    by = lambda cid, author, parent=None: comment(cid, "p", "x", parent=parent, author=author)
    comments = comments_of(spark, by("1", "bob"), by("2", "bob"), by("3", "ann", "t1_1"), by("4", "ann"), by("5", "[deleted]"),
                           by("6", None), by("7", "cat", "t1_5"), by("8", "cat", "t1_missing"))
    assert sorted(map(tuple, influence.reply_counts(posts, comments).collect())) == [("ann", "bob", 1), ("bob", "ann", 2)]


def test_retention(spark):
    month = 31 * 86_400
    by = lambda i, author, months, sub="a": comment(str(i), "p", "x", created=months * month, author=author, subreddit=sub)
    comments = comments_of(spark, by(1, "ann", 0), by(2, "ann", 0), by(3, "ann", 2), by(4, "bob", 0), by(5, "cat", 2), by(6, "ann", 2, "b"), by(7, None, 1))
    posts = posts_of(spark, post("p", 1, 0, True, "t", "x", created=5 * month, author="bob", subreddit="a"))
    got = sorted((r.subreddit, str(r.cohort), *tuple(r)[2:]) for r in activity.author_retention(posts, comments).collect())
    assert got == [("a", "1970-01-01", 0, 2, 2, 1.0), ("a", "1970-01-01", 2, 1, 2, 0.5), ("a", "1970-01-01", 5, 1, 2, 0.5),
                   ("a", "1970-03-01", 0, 1, 1, 1.0), ("b", "1970-03-01", 0, 1, 1, 1.0)]


def test_cited_sites(spark):
    posts = posts_of(spark, post("p", 1, 0, False, "t", "see HTTP://WWW.Site.org.", url="https://site.org/x", created=5, author="ann"),
                     post("q", 1, 0, True, "t", None, url="https://own.example/q", created=4))
    comments = comments_of(spark, comment("1", "p", "http://http://sub.site.org:80 https://localhost http://www.www.io", created=9, author="[deleted]"),
                           comment("2", "p", None), comment("3", "p", "(https://site.org) and http://site.org...", created=3, author="bob"))
    got = sorted(tuple(r)[1:] for r in activity.cited_sites(posts, comments).collect())
    assert got == [("site.org", 1, 1, 2, 3), ("sub.site.org", 0, 1, 0, 9), ("www.io", 0, 1, 0, 9)]


def test_phrases(spark):
    texts = [("1", "Data lake! <b>lake</b> house house"), ("2", "lake house the lake"), ("2", "lake house"), ("3", None), ("3", "lake")]
    got = phrases.key_phrases(spark.createDataFrame(texts, "thread string, text string"), WorkDir(spark, "test"), 2).collect()
    # 12 tokens: data lake lake house house, lake house the lake, lake house, lake.
    assert [(r.first, r.second, r.occurrences, r.threads) for r in got] == [("lake", "house", 3, 2)]
    assert got[0].association == pytest.approx(math.log(3 * 12 / (6 * 4)))
