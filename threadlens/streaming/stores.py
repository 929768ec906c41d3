"""Streaming upkeep of keyed stores from fetch feeds.

Each micro-batch is merged into a versioned store inside `foreachBatch`:
the new version is the latest row per id over (stored rows + accepted batch
rows), written to a new folder and committed under the batch id. Merging by
"greatest retrieved_on wins" is idempotent and order-free, and a batch whose
id is already committed is skipped, so restarts from the streaming checkpoint
neither lose nor double-apply a batch. Rejected rows go to a quarantine folder,
one subfolder per batch id (rewritten, never appended, on replay).

Every batch rewrites the store; partitioning the store by a hash of the id
and rewriting only touched partitions is the next step for very large stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from threadlens import schemas as S
from threadlens.operators import stores
from threadlens.sources import archive


def _merge_latest(store: stores.KeyedStore, batch: DataFrame, batch_id: int,
                  order: str = "retrieved_on") -> None:
    tag = f"batch-{batch_id:09d}"
    if store.has_tag(tag):
        return
    if store.exists():
        merged = stores.latest_per_key(store.read().unionByName(batch), order=order)
    else:
        merged = stores.latest_per_key(batch, order=order)
    store.commit(merged, tag=tag)


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def comment_feed(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """The comment fetch feed: Parquet files arriving in `source`; None takes all new files as one batch."""
    return _reader(spark, files_per_batch).schema(S.FETCHED_COMMENT).parquet(source)


def keep_comment_store(feed: DataFrame, store_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the comment store current from a feed of comment fetches."""
    spark = feed.sparkSession
    store = stores.KeyedStore(spark, store_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        stores.quarantine(batch, S.REQUIRED_COMMENT, "comments").write.mode("overwrite").parquet(
            f"{store_root}/_quarantine/batch={batch_id}")
        _merge_latest(store, stores.accepted(batch, S.REQUIRED_COMMENT), batch_id)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def archive_feed(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Archive dump files (JSON Lines text) arriving in `source`; None takes all new files as one batch."""
    return _reader(spark, files_per_batch).text(source).withColumnRenamed("value", "record")


def ingest_archive_stream(feed: DataFrame, store_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Flatten and clean arriving thread lines into the comment store.

    A comment keeps the row from the line with the greatest retrieved_on;
    unparsable lines are quarantined.
    """
    spark = feed.sparkSession
    store = stores.KeyedStore(spark, store_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = archive.parsed_lines(batch)
        parsed.where(F.col("v").isNull()).select("record").write.mode("overwrite").parquet(
            f"{store_root}/_quarantine/batch={batch_id}/unparsable")
        threads = archive.newest_per_post(parsed.where(F.col("v").isNotNull()))
        rows = archive.replies(threads).select(
            *archive.clean_record(F.col("v"), S.RAW_COMMENT), F.col("retrieved_on").alias("line_retrieved_on"))
        stores.quarantine(rows, S.REQUIRED_COMMENT, "comments", order="line_retrieved_on") \
            .write.mode("overwrite").parquet(f"{store_root}/_quarantine/batch={batch_id}/rows")
        _merge_latest(store, stores.accepted(rows, S.REQUIRED_COMMENT), batch_id,
                      order="line_retrieved_on")

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
