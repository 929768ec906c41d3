"""Ingest and publish: load threads from the JSON archive, clean and validate
them, upsert posts and comments into keyed stores, and publish full copies.

An ingest run has three steps, each durable and skipped when the run is resumed:

1. `batch`: the chosen archive threads are parsed, cleaned and split into
   accepted post rows, accepted comment rows and quarantined rows, written to
   the run folder (a `_SUCCESS` marker says the step finished);
2. `posts`: the batch is upserted into the post store under the run id;
3. `comments`: the same for the comment store.

A commit writes the batch next to the stored rows and then a record, so readers see either
the old or the new store, never half of one. Every run has an id of its own. Passing the id
of a stopped run resumes it, with the same result as if it had never stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas as S
from threadlens.functions.time import date_window
from threadlens.operators import stores
from threadlens.sources import archive, fs
from threadlens.sources.tables import seed_fullnames

STEPS = ("posts", "comments")


@dataclass
class Selection:
    """Which archive threads to load: seed ids or post fullnames, or a community and a UTC date range."""

    seeds: DataFrame | None = None
    names: DataFrame | None = None
    community: str | None = None
    start: str | None = None
    end: str | None = None


def select_threads(lines: DataFrame, selection: Selection) -> DataFrame:
    """The newest line of every selected thread, parsed."""
    parsed = archive.parsed_lines(lines)
    names = selection.names
    if selection.seeds is not None:
        names = seed_fullnames(selection.seeds).select(F.col("fullname").alias("name"))
    if names is not None:
        parsed = parsed.join(names.select("name").distinct(), "name", "left_semi")
    if selection.community is not None or selection.start or selection.end:
        lo, hi = date_window(selection.start, selection.end)
        parsed = parsed.where(
            (F.col("subreddit") == F.lit(selection.community))
            & (F.col("created_utc") >= lo) & (F.col("created_utc") < hi)
        )
    return archive.newest_per_post(parsed)


def archive_batch(lines: DataFrame, selection: Selection) -> tuple[DataFrame, DataFrame]:
    """Cleaned raw post rows (22 columns) and comment rows (16 columns), each with its line's `retrieved_on`."""
    threads = select_threads(lines, selection)
    posts = threads.select(*archive.clean_record(F.col("v"), S.RAW_POST), "retrieved_on")
    comments = archive.replies(threads).select(*archive.clean_record(F.col("v"), S.RAW_COMMENT), "retrieved_on")
    return posts, comments


def split_batch(posts: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted posts, accepted comments, quarantined rows with reasons).

    Rows missing a required column are rejected, with a row per such column. If threads share a comment id, the
    row from the line with the greatest `retrieved_on` counts, then the one of the greatest thread.
    """
    rejected = stores.quarantine(posts, S.REQUIRED_POST, "submissions").unionByName(
        stores.quarantine(comments, S.REQUIRED_COMMENT, "comments"))
    newest = lambda df, required, tie: stores.latest_per_key(
        stores.accepted(df, required).withColumn("_age", F.struct("retrieved_on", tie)), order="_age").drop("_age", "retrieved_on")
    return newest(posts, S.REQUIRED_POST, "name"), newest(comments, S.REQUIRED_COMMENT, "link_id"), rejected


def raw_store(history: DataFrame, kind: str) -> DataFrame:
    """Current rows of a fetch history, cut to the raw columns."""
    if kind == "posts":
        return stores.current_posts(history).select(*S.names(S.RAW_POST))
    return stores.current_comments(history).select(*S.names(S.RAW_COMMENT))


class ForumStores:
    """The post and comment stores under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.posts = stores.KeyedStore(spark, f"{self.root}/posts")
        self.comments = stores.KeyedStore(spark, f"{self.root}/comments")

    def seed_from(self, post_history: DataFrame, comment_history: DataFrame) -> "ForumStores":
        """Create each store from the current rows of its history, if absent."""
        if not self.posts.exists():
            self.posts.commit(raw_store(post_history, "posts"), tag="v-initial")
        if not self.comments.exists():
            self.comments.commit(raw_store(comment_history, "comments"), tag="v-initial")
        return self

    def batch_dir(self, run_id: str) -> str:
        return f"{self.root}/_runs/{run_id}/batch"

    def write_batch(self, lines: DataFrame, selection: Selection, run_id: str) -> None:
        """Clean the selected threads and write accepted and quarantined rows, unless this run did so before."""
        batch = self.batch_dir(run_id)
        if fs.exists(self.spark, f"{batch}/_SUCCESS"):
            return
        ok_posts, ok_comments, rejected = split_batch(*archive_batch(lines, selection))
        ok_posts.write.mode("overwrite").parquet(f"{batch}/posts")
        ok_comments.write.mode("overwrite").parquet(f"{batch}/comments")
        rejected.write.mode("overwrite").parquet(f"{batch}/quarantine")
        fs.create_text(self.spark, f"{batch}/_SUCCESS", run_id)

    def apply(self, run_id: str, step: str) -> None:
        """Upsert a run's rows into one store (`posts` or `comments`), unless this run did so before."""
        store = {"posts": self.posts, "comments": self.comments}[step]
        store.upsert(self.spark.read.parquet(f"{self.batch_dir(run_id)}/{step}"), tag=f"v-{run_id}")

    def ingest(self, lines: DataFrame, selection: Selection, run_id: str | None = None) -> str:
        """Upsert the selected threads into both stores; returns the run id, which resumes this run if passed in."""
        run_id = run_id or uuid.uuid4().hex[:16]
        self.write_batch(lines, selection, run_id)
        for step in STEPS:
            self.apply(run_id, step)
        return run_id

    def quarantine(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.batch_dir(run_id)}/quarantine")


def publish(df: DataFrame, destination: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Replace the destination folder with a full copy of `df`; return the published table.

    The source must not be read from `destination` itself (an overwrite
    deletes the files it reads).
    """
    df.write.mode("overwrite").format(fmt).options(**options).save(destination)
    return df.sparkSession.read.format(fmt).options(**options).load(destination)
