"""Running word counts of live comment text per community, with retractions.

State is one versioned store holding two tables: the latest fetch of each
comment (id, retrieved_on, subreddit, body) and the counts per (subreddit,
word). For each micro-batch:

1. keep per id the batch's latest fetch, and only if it is newer than the
   stored one;
2. the words of the replaced stored fetch are subtracted and the words of the
   new fetch added (a body turned to [deleted] thus removes its words);
3. the count deltas are merged into the counts and both tables are committed
   together under the batch id, so a replayed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.functions.text import COMMENT_MARKERS, STOP_WORDS, free_of, tokenize
from threadlens.operators import stores

_LATEST = ["id", "retrieved_on", "subreddit", "body"]


def word_rows(comments: DataFrame, sign: int) -> DataFrame:
    """(subreddit, word, occurrences, comments) contributed by each comment, signed."""
    words = (
        comments.where(free_of("body", COMMENT_MARKERS))
        .select("id", "subreddit", F.explode(tokenize("body")).alias("word"))
        .where(~F.col("word").isin(list(STOP_WORDS)))
        .groupBy("subreddit", "word", "id").agg(F.count(F.lit(1)).alias("n"))
    )
    return words.groupBy("subreddit", "word").agg(
        (F.sum("n") * sign).alias("occurrences"), (F.count(F.lit(1)) * sign).alias("comments"))


def keep_word_counts(feed: DataFrame, store_root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    spark = feed.sparkSession
    store = stores.KeyedStore(spark, store_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:09d}"
        if store.has_tag(tag):
            return
        fresh = stores.latest_per_key(batch.where(F.col("id").isNotNull()).select(*_LATEST))
        if store.exists():
            latest = store.read_part("latest")
            counts = store.read_part("counts")
        else:
            latest = spark.createDataFrame([], fresh.schema)
            counts = spark.createDataFrame([], "subreddit string, word string, occurrences bigint, comments bigint")
        old = latest.select(*[F.col(c).alias(f"old_{c}") for c in _LATEST])
        changed = fresh.join(old, fresh["id"] == old["old_id"], "left").where(
            F.col("old_retrieved_on").isNull() | (F.col("retrieved_on") > F.col("old_retrieved_on")))
        replaced = changed.where(F.col("old_id").isNotNull()).select(
            *[F.col(f"old_{c}").alias(c) for c in _LATEST])
        added = changed.select(*_LATEST)
        delta = word_rows(added, 1).unionByName(word_rows(replaced, -1))
        new_counts = (
            counts.unionByName(delta).groupBy("subreddit", "word")
            .agg(F.sum("occurrences").cast("long").alias("occurrences"),
                 F.sum("comments").cast("long").alias("comments"))
            .where(F.col("comments") > 0)
        )
        new_latest = latest.join(added.select("id"), "id", "left_anti").unionByName(added)
        store.commit_many({"latest": new_latest, "counts": new_counts}, tag=tag)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
