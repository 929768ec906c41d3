"""Streaming upkeep on small made-up feeds: out-of-order fetches, restarts,
retractions."""

from threadlens import schemas as S
from threadlens.operators import stores
from threadlens.sources.staging import WorkDir
from threadlens.streaming import stores as stream_stores
from threadlens.streaming import word_counts
from tests.fixtures import comment


def arrive(spark, rows, folder):
    spark.createDataFrame(rows, S.FETCHED_COMMENT).coalesce(1).write.mode("append").parquet(folder)


def run(query_factory):
    query_factory().awaitTermination()


def test_comment_store_keeps_newest_fetch_across_restarts(spark):
    work = WorkDir(spark, "stream-test")
    feed, store, ckpt = work.table("feed"), work.table("store"), work.table("ckpt")

    def start():
        return stream_stores.keep_comment_store(stream_stores.comment_feed(spark, feed), store, ckpt)

    arrive(spark, [comment("a", "p", "new text", retrieved=20), comment("b", "p", "b1", retrieved=5)], feed)
    run(start)
    # an older fetch of a arrives late, a repeat of b, and a row without a parent link
    arrive(spark, [comment("a", "p", "old text", retrieved=10), comment("b", "p", "b1", retrieved=5),
                   comment("c", "p", "x", retrieved=7, link_id=None)], feed)
    run(start)
    run(start)  # nothing new: a restart with no input changes nothing
    got = {r.id: r.body for r in stores.KeyedStore(spark, store).read().collect()}
    assert got == {"a": "new text", "b": "b1"}
    rejected = spark.read.parquet(f"{store}/_quarantine").collect()
    assert [(r.id, r.reason) for r in rejected] == [("c", "null_link_id")]


def test_word_counts_retract_deleted_bodies(spark):
    work = WorkDir(spark, "words-test")
    feed, store, ckpt = work.table("feed"), work.table("store"), work.table("ckpt")

    def start():
        return word_counts.keep_word_counts(stream_stores.comment_feed(spark, feed), store, ckpt)

    arrive(spark, [comment("a", "p", "spark kafka spark", retrieved=1),
                   comment("b", "p", "kafka stream", retrieved=1)], feed)
    run(start)
    arrive(spark, [comment("a", "p", "[deleted]", retrieved=2),
                   comment("b", "p", "kafka stream", retrieved=1)], feed)
    run(start)
    got = {(r.subreddit, r.word): (r.occurrences, r.comments)
           for r in stores.KeyedStore(spark, store).read_part("counts").collect()}
    assert got == {("forum", "kafka"): (1, 1), ("forum", "stream"): (1, 1)}


def test_hourly_activity_and_alerts(spark):
    from threadlens.streaming import activity

    work = WorkDir(spark, "hourly-test")
    feed = work.table("feed")
    h = 1_700_000_000 - 1_700_000_000 % 3600
    rows = [
        comment("a", "p", "x", created=h + 10, retrieved=h + 100, author="ann"),
        # a later fetch of a, its author gone: a counts once, as first fetched
        comment("a", "p", "[deleted]", created=h + 10, retrieved=h + 200, author="[deleted]"),
        comment("b", "p", "y", created=h + 20, retrieved=h + 300, author="bob"),
        comment("c", "p", "z", created=h + 30, retrieved=h + 30 + 8 * 86400, author="cy"),  # too late
        comment("d", "q", "w", created=h + 3700, retrieved=h + 3800, author=None),
    ]
    arrive(spark, rows[:2], feed)
    arrive(spark, rows[2:], feed)
    for i in range(3):
        spark.createDataFrame(activity.heartbeat(spark, h + 3700 + i).collect(), S.FETCHED_COMMENT) \
            .coalesce(1).write.mode("append").parquet(feed)

    def sink_of(build, name):
        out, ckpt = work.table(f"{name}_out"), work.table(f"{name}_ckpt")
        activity.write_append(build(stream_stores.comment_feed(spark, feed)), out, ckpt).awaitTermination()
        return spark.read.parquet(out)

    hourly = {(r.link_id, r.comments, r.authors) for r in sink_of(activity.hourly_activity, "hourly").collect()}
    assert hourly == {("t3_p", 2, 2), ("t3_q", 1, 0)}
    alerts = sink_of(lambda f: activity.hot_threads(f, m=2), "alerts").collect()
    assert [(r.link_id, r.comments) for r in alerts] == [("t3_p", 2)]
