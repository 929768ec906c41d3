"""Lasting community stores, day batches and repairs, with results worked out by hand. All rows are made up for the test."""

import json

import pytest

from tests.fixtures import comment, post
from tests.test_stores import archive_line, reply
from threadlens import schemas as S
from threadlens.plans import community_jobs as jobs
from threadlens.session import new_work_dir
from threadlens.sources.staging import WorkDir

JANUARY, FEBRUARY, DAY = 1_704_100_000, 1_706_800_000, 86_400


@pytest.fixture
def folder(spark, tmp_path):
    def write(posts=(), comments=(), lines=(), seeds=()):
        for name, rows, schema in (("submissions", posts, S.FETCHED_POST), ("comments", comments, S.FETCHED_COMMENT),
                                   ("archive_threads", [(x,) for x in lines], S.ARCHIVE_LINE),
                                   ("requested_posts", [(x,) for x in seeds], S.SEED_IDS)):
            spark.createDataFrame(list(rows), schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def line_of(community, *args, **kwargs):
    return json.dumps(json.loads(archive_line(*args, **kwargs)) | {"subreddit": community})


def test_stores_last_between_runs(spark, folder):
    histories = {"posts": [post("p", 1, 0, True, "stored", "x", subreddit="a")],
                 "comments": [comment("k1", "p", "stored", subreddit="a"), comment("k2", "p", "stored", subreddit="a"),
                              comment("k1", "p", "elsewhere", subreddit="B")]}
    lines = [
        line_of("a", "p", "january", [reply("k1", "p", "t3_p", "jan"), reply("k3", "p", "t3_p", "jan")], JANUARY),
        line_of("a", "p", "older in january", [reply("k9", "p", "t3_p", "never chosen")], JANUARY - 5),
        line_of("a", "p", "february", [reply("k3", "p", "t3_p", "feb"), reply("k4", "p", None, "no parent")], FEBRUARY),
        line_of("a", "q", "shares k3", [reply("k3", "q", "t3_q", "feb, newer")], FEBRUARY + 5),
        "no json", json.dumps({"id": "z", "name": "t3_z", "subreddit": "a"}),
    ]
    root = new_work_dir(spark, "test")
    want = {("a", "k1"): "jan", ("a", "k2"): "stored", ("a", "k3"): "feb, newer", ("B", "k1"): "elsewhere"}
    args = {"store_root": root, "posts_table": "test_posts", "comments_table": "test_comments"}
    for _ in range(2):  # the second run finds everything in place
        got = jobs.sync_community_stores(spark, folder(lines=lines, **histories), **args)
        assert {(r.subreddit, r.id): r.body for r in got.collect()} == want
    assert {(r.subreddit, r.id): r.title for r in spark.table("test_posts").collect()} == {("a", "p"): "february", ("a", "q"): "shares k3"}
    # A later run with another archive continues from there, whatever the histories hold.
    got = jobs.sync_community_stores(spark, folder(lines=[line_of("c", "r", "new", [reply("k5", "r", "t3_r", "x")], JANUARY)]), **args)
    assert {(r.subreddit, r.id): r.body for r in spark.table("test_comments").collect()} == want | {("c", "k5"): "x"}
    assert got.columns == ["subreddit", *S.names(S.RAW_COMMENT)]


def test_rejected_lines_and_rows_are_kept_with_reasons(spark):
    lines = [line_of("a", "p", "t", [reply("k", "p", None, "x")], JANUARY), "no json", json.dumps({"id": "z", "subreddit": "a"}),
             json.dumps({"id": "y", "retrieved_on": 5}), json.dumps({"subreddit": "a", "retrieved_on": 5})]
    batches = jobs.monthly_batches(spark.createDataFrame([(x,) for x in lines], "record string"), WorkDir(spark, "test"))
    assert sorted((r.table_name, r.id or "", r.reason) for r in batches["rejected"].collect()) == [
        ("comments", "k", "null_parent_id"), ("lines", "", "null_id"), ("lines", "", "unreadable"),
        ("lines", "y", "null_subreddit"), ("lines", "z", "null_retrieved_on")]


def test_a_batch_with_a_violation_is_refused_whole(spark, folder):
    at = lambda day, **extra: {"retrieved": day * DAY + 10, **extra}
    rows = [
        comment("a", "p", "first", **at(1)), comment("a", "p", "first", **at(1)), comment("b", "p", "first", **at(1)),
        comment("c", "p", "refused", **at(2)), comment("a", "p", "refused", **at(2)), comment("d", "p", "broken", **at(2, link_id=None)),
        comment("a", "p", "third", **at(3)), comment("c", "p", "third", **at(3)), comment("a", "p", "third, later", retrieved=3 * DAY + 20),
        comment("a", "p", "other", subreddit="other", **at(2)),
    ]
    root = new_work_dir(spark, "test")
    got = jobs.load_community_day_batches(spark, folder(comments=rows), root)
    outcome = lambda df: sorted((r.subreddit, str(r.day), *tuple(r)[2:]) for r in df.collect())
    assert outcome(got) == [
        ("forum", "1970-01-02", 2, 0, True, 2, 0, 2),
        ("forum", "1970-01-03", 3, 1, False, 0, 0, 2),
        ("forum", "1970-01-04", 3, 0, True, 1, 1, 3),
        ("other", "1970-01-03", 1, 0, True, 1, 0, 1),
    ]
    stored = lambda: {(r.subreddit, r.id): r.body for r in jobs.community_store(spark, root, "comments").read().collect()}
    want = {("forum", "a"): "third, later", ("forum", "b"): "first", ("forum", "c"): "third", ("other", "a"): "other"}
    assert stored() == want
    # A refused batch leaves a store that already has rows as it was; the next day goes on from there.
    more = [comment("a", "p", "refused", **at(8)), comment("z", "p", "x", **at(8, name=None)), comment("e", "p", "new", **at(9))]
    assert outcome(jobs.load_community_day_batches(spark, folder(comments=more), root)) == [
        ("forum", "1970-01-09", 2, 1, False, 0, 0, 3), ("forum", "1970-01-10", 1, 0, True, 1, 0, 4)]
    assert stored() == want | {("forum", "e"): "new"}


def test_incomplete_threads_are_repaired(spark, folder):
    posts = [post("whole", 1, 1, True, "t", "x"), post("gap", 1, 1, True, "t", "x")]
    comments = [comment("w1", "whole", "x"), comment("w2", "whole", "x", parent="t1_w1"), comment("g2", "gap", "x", parent="t1_g1"),
                comment("l1", "lost", "x")]
    lines = [archive_line("gap", "t", [reply("g1", "gap", "t3_gap", "x")]), archive_line("lost", "t", []), archive_line("whole", "new", [])]
    data = folder(posts, comments, lines, ["whole", "seed", "seed"])
    got = {r.fullname: tuple(r)[1:] for r in jobs.backfill_incomplete_threads(spark, data).collect()}
    assert got == {"t3_gap": (False, True, True, 1, 2), "t3_lost": (True, False, True, 1, 1), "t3_seed": (True, False, False, 0, 0)}


def test_no_request_asks_for_more_than_allowed(spark):
    from threadlens.sources.fetch import number_requests

    names = spark.range(1050).selectExpr("concat('t3_', id) AS name").repartition(3)
    sizes = [r["count"] for r in number_requests(names.union(names), "name").groupBy("request").count().collect()]
    assert sum(sizes) == 1050 and max(sizes) == 100
