"""Event-time activity of the comment feed: comments per thread and hour,
and alerts for threads that get busy.

Acceptance: a fetch counts when name and link_id are present and it was
fetched at most `max_lateness` after the comment was written. Event time is
created_utc, with a watermark of `max_lateness`: fed in fetch order, an
accepted row is never behind the watermark.

Two chained stateful aggregations run in append mode:
1. per (link_id, hour, comment): the author of the earliest accepted fetch,
   so each comment counts once;
2. per (link_id, hour): comments and distinct real authors (a set in state,
   bounded by one thread-hour's authors).
A row is emitted once the watermark passes the end of its hour, when it can
no longer change. The watermark is taken on the raw feed, before acceptance,
so a feed can close its last open hours with a heartbeat: a fetch without a
name (never counted) whose created_utc lies past the last hour plus the
lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATENESS_SECONDS = 7 * 24 * 3600


def accepted_fetches(feed: DataFrame, max_lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Watermarked feed rows that count: named, linked and not fetched too late."""
    timed = feed.withColumn("event_time", F.timestamp_seconds("created_utc")).withWatermark(
        "event_time", f"{max_lateness} seconds")
    ok = (
        F.col("name").isNotNull() & F.col("link_id").isNotNull()
        & ((F.col("retrieved_on") - F.col("created_utc")) <= max_lateness)
    )
    # One expression that reads the event time: the optimizer would push plain
    # column predicates below the watermark, hiding heartbeats from it.
    return timed.where(F.when(F.col("event_time").isNull(), F.lit(False)).otherwise(ok))


def hourly_activity(feed: DataFrame, max_lateness: int = LATENESS_SECONDS) -> DataFrame:
    """(link_id, hour, comments, authors), final per hour."""
    rows = accepted_fetches(feed, max_lateness)
    once = rows.groupBy("link_id", F.window("event_time", "1 hour"), "name").agg(
        F.min_by("author", "retrieved_on").alias("author"))
    real = F.when(F.col("author").isNotNull() & (F.col("author") != "[deleted]"), F.col("author"))
    per_hour = once.groupBy("link_id", "window").agg(
        F.count(F.lit(1)).alias("comments"),
        F.collect_set(real).alias("_authors"),
    )
    return per_hour.select(
        "link_id", F.col("window.start").alias("hour"), "comments",
        F.size("_authors").cast("long").alias("authors"))


def hot_threads(feed: DataFrame, m: int = 50, max_lateness: int = LATENESS_SECONDS) -> DataFrame:
    """(link_id, hour, comments) for thread-hours with at least m comments."""
    return hourly_activity(feed, max_lateness).where(F.col("comments") >= m).select(
        "link_id", "hour", "comments")


def heartbeat(spark, after_epoch: int, max_lateness: int = LATENESS_SECONDS):
    """A one-row fetch that is never counted but moves event time past
    `after_epoch` + lateness, closing every hour up to `after_epoch`."""
    from threadlens import schemas as S

    t = after_epoch + max_lateness + 2 * 3600
    row = {f.name: None for f in S.FETCHED_COMMENT.fields}
    row.update(created_utc=t, retrieved_on=t)
    return spark.createDataFrame([tuple(row.values())], S.FETCHED_COMMENT)


def write_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed rows to a Parquet sink (exactly once via the file sink log)."""
    writer = (
        df.writeStream.outputMode("append").format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
