"""Preview of an archive load, and replies saved from nameless threads, with results worked out by hand.

All rows are made up for the test.
"""

import json

from tests.fixtures import comment, post
from tests.test_stores import archive_line, reply
from threadlens import schemas as S
from threadlens.plans import archive_jobs as jobs
from threadlens.plans.ingest import ForumStores
from threadlens.session import new_work_dir


def write_tables(spark, root, posts=(), comments=(), **lines):
    for name, rows, schema in (("submissions", posts, S.FETCHED_POST), ("comments", comments, S.FETCHED_COMMENT),
                               *((name, [(x,) for x in records], S.ARCHIVE_LINE) for name, records in lines.items())):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def as_stored(line, node, schema):
    """A stored row with exactly what the archive holds of this record."""
    row = dict.fromkeys(S.names(schema)) | {k: v for k, v in node.items() if k in S.names(schema)}
    row["created_utc"] = int(row["created_utc"])
    return tuple((row | {"subreddit": "forum", "retrieved_on": line["retrieved_on"]})[c] for c in [*S.names(schema), "subreddit", "retrieved_on"])


def test_preview(spark, tmp_path):
    same = json.loads(archive_line("s", "same", [reply("k1", "s", "t3_s", "as stored"), reply("k2", "s", "t1_k1", "edited")], 100))
    lines = [
        json.dumps(same), json.dumps(same),
        archive_line("s", "too old", [reply("k8", "s", "t3_s", "never chosen")], 99),
        archive_line("o", "old title", [reply("k3", "o", None, "no parent"), reply("k4", "o", "t3_o", "shared, a")], 50),
        archive_line("p", "new post", [reply("k4", "p", "t3_p", "shared, b")], 50),
        json.dumps({"id": "x", "name": "t3_x", "replies": [reply("k7", "x", "t3_x", "no time")]}),
        json.dumps({"id": "n", "retrieved_on": 5, "replies": [reply("k6", "n", "t3_n", "post has no name")]}),
        "no json",
    ]
    posts = [as_stored(same, same, S.RAW_POST), post("o", 1, 0, True, "newer title", "", retrieved=60)]
    comments = [as_stored(same, same["replies"][0], S.RAW_COMMENT),
                as_stored(same | {"retrieved_on": 200}, same["replies"][1] | {"body": None}, S.RAW_COMMENT), comment("k5", "p", "stays")]
    got = jobs.preview_archive_load(spark, write_tables(spark, tmp_path, posts, comments, archive_threads=lines)).collect()
    found = {(r.table_name, r.id): (r.action, r.changed, r.older) for r in got}
    action, changed, older = found.pop(("submissions", "o"))
    assert (action, older) == ("replace", True) and "title" in changed and "id" not in changed and changed == sorted(changed)
    assert len(got) == len(found) + 1 and found == {
        ("submissions", "s"): ("same", [], False), ("submissions", "p"): ("insert", [], False),
        ("comments", "k1"): ("same", [], False), ("comments", "k2"): ("replace", ["body"], True),
        ("comments", "k4"): ("insert", [], False), ("comments", "k6"): ("insert", [], False),
    }


def test_a_comment_shared_by_lines_of_one_age_comes_from_the_greater_line(spark, tmp_path):
    lines = [archive_line("a", "t", [reply("k", "a", "t3_a", "lesser")], 50), archive_line("b", "t", [reply("k", "b", "t3_b", "greater")], 50)]
    stored = comment("k", "b", "greater")
    got = jobs.preview_archive_load(spark, write_tables(spark, tmp_path, (), [stored], archive_threads=lines))
    assert "body" not in got.where("id = 'k'").first().changed


def test_replies_of_nameless_threads_are_saved(spark, tmp_path):
    def nameless(pid, replies, retrieved=100, **fields):
        return json.dumps(json.loads(archive_line(pid, "t", replies, retrieved)) | {"name": None} | fields)

    lines = [
        nameless("p", [reply("k1", "p", "t3_p", "newest", [reply("k2", "p", "t1_k1", "below")]), reply("k3", "p", None, "no parent")]),
        nameless("p", [reply("k1", "p", "t3_p", "older")], 50, name=[]),
        nameless("q", [reply("k1", "q", "t3_q", "no time")], None),
        nameless("r", [reply("k4", "r", "t3_r", "lesser thread")]), nameless("s", [reply("k4", "s", "t3_s", "greater thread")]),
        archive_line("t", "named", [reply("k5", "t", "t3_t", "not in this batch")]), "no json",
    ]
    data = write_tables(spark, tmp_path, [post("p", 1, 0, True, "t", "")], [comment("k1", "p", "stored"), comment("k0", "p", "stored")],
                        damaged_threads=lines + lines[:1])
    root = new_work_dir(spark, "test")
    want = {("k1", "t3_p", True, True), ("k2", "t3_p", False, True), ("k4", "t3_s", False, False)}
    assert {tuple(r) for r in jobs.nameless_thread_replies(spark, data, root).collect()} == want
    again = {tuple(r) for r in jobs.nameless_thread_replies(spark, data, root).collect()}
    assert again == {(i, link, True, post_stored) for i, link, _, post_stored in want}
    assert {r.id: r.body for r in ForumStores(spark, root).comments.read().collect()} == {
        "k0": "stored", "k1": "newest", "k2": "below", "k4": "greater thread"}
    bad = spark.read.parquet(f"{root}/_runs/*/quarantine").distinct().collect()
    assert {(r.table_name, r.id, r.reason) for r in bad} == {
        ("lines", None, "unreadable"), ("comments", "k3", "null_parent_id"), *(("submissions", p, "null_name") for p in "pqrs")}
