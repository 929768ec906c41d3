import pytest

from threadlens import schemas as S
from threadlens.operators import stores
from threadlens.plans.ingest import STEPS, ForumStores, Selection
from threadlens.sources.staging import WorkDir
from tests.fixtures import comment, post


def kv(spark, rows):
    return spark.createDataFrame(rows, "id string, v string")


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = kv(spark, [("1", "a"), ("2", "b")])
    batch = kv(spark, [("2", None), ("3", "c")])
    once = stores.upsert(stored, batch)
    twice = stores.upsert(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.v for r in once.collect()} == {"1": "a", "2": None, "3": "c"}


def test_empty_batch_changes_nothing(spark):
    stored = kv(spark, [("1", "a")])
    assert stores.upsert(stored, kv(spark, [])).collect() == stored.collect()


def test_latest_per_key_keeps_newest_fetch(spark):
    rows = [post("x", 1, 0, True, "t", "old", retrieved=10),
            post("x", 5, 2, True, "t", "[removed]", retrieved=20),
            post("x", 5, 2, True, "t", "[removed]", retrieved=20),
            post("y", 40000, 0, True, "t", "big votes", retrieved=5)]
    df = spark.createDataFrame(rows, S.FETCHED_POST)
    got = {r.id: r for r in stores.current_posts(df).collect()}
    assert got["x"].selftext == "[removed]" and got["x"].ups == 5
    assert got["y"].ups == 40000


def test_constraint_violations(spark):
    good = post("a", 1, 0, True, "t", "b")
    no_name = post("b", 1, 0, True, "t", "b", name=None)
    clash1 = post("c", 1, 0, True, "t", "one", retrieved=5)
    clash2 = post("c", 1, 0, True, "t", "two", retrieved=5)
    df = spark.createDataFrame([good, no_name, no_name, clash1, clash2], S.FETCHED_POST)
    got = sorted((r.id, r.reason) for r in stores.violations(df, S.REQUIRED_POST, "submissions").collect())
    assert got == [("b", "null_name"), ("c", "key_conflict")]
    with pytest.raises(stores.ConstraintError):
        stores.check_batch(df, S.REQUIRED_POST, "submissions")


def test_keyed_store_versions_switch_and_replay(spark):
    work = WorkDir(spark, "store-test")
    st = stores.KeyedStore(spark, work.table("s"))
    st.commit(kv(spark, [("1", "a")]), tag="v1")
    st.commit(kv(spark, [("1", "b")]), tag="v2")
    st.commit(kv(spark, [("1", "c")]), tag="v2")
    assert st.read().collect()[0].v == "b"
    assert [c["version"] for c in st.commits()] == ["v1", "v2"]


def archive_line(pid, title, replies, retrieved=100):
    import json
    return json.dumps({"id": pid, "name": f"t3_{pid}", "subreddit": "forum", "title": title,
                       "created_utc": 1659312000.0, "retrieved_on": retrieved, "is_self": True,
                       "selftext": "", "replies": replies})


def reply(cid, pid, parent, body, replies=""):
    return {"id": cid, "name": f"t1_{cid}", "link_id": f"t3_{pid}", "parent_id": parent,
            "body": body, "created_utc": 1659312600, "replies": replies}


def test_ingest_resumes_to_the_same_stores(spark):
    history_p = spark.createDataFrame([post("p1", 1, 0, True, "old", "x")], S.FETCHED_POST)
    history_c = spark.createDataFrame([comment("k0", "p1", "hello")], S.FETCHED_COMMENT)
    lines = spark.createDataFrame([
        (archive_line("p1", "new title", [reply("k1", "p1", "t3_p1", "hi",
                                                 [reply("k2", "p1", "t1_k1", "deep")])]),),
        (archive_line("p2", "second", [reply("k3", "p2", "t3_p2", "x"),
                                       reply("k4", "p2", None, "no parent")]),),
        ("not json at all",),
    ], "record string")
    seeds = spark.createDataFrame([("p1",), ("p2",), ("p2",), ("zz",)], S.SEED_IDS)

    def run(stops):
        """An ingest that stops after each of the given steps in turn and is then resumed."""
        st = ForumStores(spark, WorkDir(spark, "ingest-test").path).seed_from(history_p, history_c)
        for last in stops:
            st.write_batch(lines, Selection(seeds=seeds), "run-1")
            for step in STEPS[: last]:
                st.apply("run-1", step)
        return st, st.ingest(lines, Selection(seeds=seeds), "run-1")

    plain, run_id = run([])
    resumed, _ = run([0, 1, 0, 2])
    for a, b in ((plain.posts, resumed.posts), (plain.comments, resumed.comments)):
        assert sorted(a.read().collect()) == sorted(b.read().collect())
    posts = {r.id: r for r in plain.posts.read().collect()}
    assert posts["p1"].title == "new title" and set(posts) == {"p1", "p2"}
    comments = {r.id for r in plain.comments.read().collect()}
    assert comments == {"k0", "k1", "k2", "k3"}
    bad = plain.quarantine(run_id).collect()
    assert [(r.id, r.reason) for r in bad] == [("k4", "null_parent_id")]
    before = sorted(plain.posts.read().collect())
    plain.ingest(lines, Selection(seeds=seeds), run_id="again")
    assert sorted(plain.posts.read().collect()) == before


def test_second_seed_list_lands_too(spark):
    st = ForumStores(spark, WorkDir(spark, "ingest-test").path).seed_from(
        spark.createDataFrame([], S.FETCHED_POST), spark.createDataFrame([], S.FETCHED_COMMENT))
    lines = spark.createDataFrame([(archive_line(p, p, []),) for p in ("p1", "p2")], "record string")
    for p in ("p1", "p2"):
        st.ingest(lines, Selection(seeds=spark.createDataFrame([(p,)], S.SEED_IDS)))
    assert {r.id for r in st.posts.read().collect()} == {"p1", "p2"}


def test_comment_in_two_threads_comes_from_the_newer_line(spark):
    from threadlens.plans.ingest import split_batch

    raw = lambda rows, schema, keep: spark.createDataFrame(rows, schema).select(*S.names(keep), "retrieved_on")
    posts = raw([post("p", 1, 0, True, "t", "x")], S.FETCHED_POST, S.RAW_POST)
    comments = raw([comment("k", "p", "old", retrieved=1), comment("k", "q", "new", retrieved=2),
                    comment("m", "p", "same"), comment("m", "p", "same"), comment("n", "p", "x", link_id=None)],
                   S.FETCHED_COMMENT, S.RAW_COMMENT)
    ok_p, ok_c, bad = split_batch(posts, comments)
    assert [r.id for r in ok_p.collect()] == ["p"]
    assert sorted((r.id, r.body) for r in ok_c.collect()) == [("k", "new"), ("m", "same")]
    assert [(r.table_name, r.id, r.reason) for r in bad.collect()] == [("comments", "n", "null_link_id")]


def test_store_is_rewritten_after_many_upserts(spark, monkeypatch):
    monkeypatch.setattr(stores.KeyedStore, "MOST_PARTS", 3)
    root = WorkDir(spark, "store-test").path
    for i in range(7):
        stores.KeyedStore(spark, root).upsert(kv(spark, [("always", str(i)), (str(i), "once")]), tag=f"run-{i}")
        stores.KeyedStore(spark, root).upsert(kv(spark, [("always", "again")]), tag=f"run-{i}")
    store = stores.KeyedStore(spark, root)
    assert {r.id: r.v for r in store.read().collect()} == {"always": "6"} | {str(i): "once" for i in range(7)}
    assert max(len(c["parts"]) for c in store.commits()) == 3
