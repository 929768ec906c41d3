"""Jobs around loading the archive: what a load would change, and what can be saved from damaged lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens import schemas as S
from threadlens.operators import stores
from threadlens.plans.ingest import ForumStores
from threadlens.session import new_work_dir
from threadlens.sources import archive, tables
from threadlens.sources.staging import WorkDir


def newest_lines(lines: DataFrame) -> DataFrame:
    """Per post id the line with the greatest retrieved_on, then the greatest line; lines without either are left out."""
    parsed = archive.parsed_lines(lines).withColumn("post_id", archive.clean_field(F.col("v"), S.RAW_POST["id"]))
    newest = Window.partitionBy("post_id").orderBy(F.desc("retrieved_on"), F.desc("record"))
    return parsed.where("post_id is not null and retrieved_on is not null").withColumn(
        "_rn", F.row_number().over(newest)).where("_rn = 1").select("post_id", "subreddit", "retrieved_on", "record", "v")


def winning_comments(chosen: DataFrame, work: WorkDir) -> DataFrame:
    """Accepted replies of the chosen lines, one per id: from the line with the greatest retrieved_on, then the greatest line."""
    found = archive.replies(chosen.withColumnRenamed("post_id", "name")).select(
        F.col("post_name").alias("post_id"), "retrieved_on", *archive.clean_record(F.col("v"), S.RAW_COMMENT))
    rows = work.write(stores.accepted(found, S.REQUIRED_COMMENT), "replies")
    # Lines are long, so they are compared only where threads of the same age share a comment.
    shared = rows.groupBy("id", "retrieved_on").agg(F.min("post_id").alias("a"), F.max("post_id").alias("b")).where("a <> b")
    rivals = rows.join(shared, ["id", "retrieved_on"], "left_semi").select("id", "post_id").distinct().join(
        chosen.select("post_id", F.col("record").alias("_line")), "post_id")
    age = F.struct("retrieved_on", "_line", F.struct(*S.names(S.RAW_COMMENT)))
    return stores.latest_per_key(rows.join(rivals, ["id", "post_id"], "left").withColumn("_age", age), order="_age").drop(
        "_age", "_line", "post_id")


def compare_with_store(incoming: DataFrame, stored: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """What an upsert of `incoming` would do to each of its ids: insert, replace or leave the same.

    `changed` names the columns with another value, in alphabetical order; NULLs equal each other. `older` tells that
    the incoming row was fetched before the stored one.
    """
    before = stored.select("id", F.struct("retrieved_on", *columns).alias("old"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(columns)]
    known = F.col("old").isNotNull()
    changed = F.when(known, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return incoming.join(before, "id", "left").withColumn("changed", changed).select(
        F.lit(table_name).alias("table_name"), "id",
        F.when(~known, "insert").when(F.size("changed") > 0, "replace").otherwise("same").alias("action"), "changed",
        F.coalesce(F.col("retrieved_on") < F.col("old.retrieved_on"), F.lit(False)).alias("older"))


def preview_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored posts and comments a load of the archive would add, change or overwrite with older content.

    Nothing is loaded. One row per table and incoming id.
    """
    work = WorkDir(spark, "preview")
    chosen = work.write(newest_lines(tables.read_archive(spark, data_dir)), "chosen")
    posts = stores.accepted(chosen.select("retrieved_on", *archive.clean_record(F.col("v"), S.RAW_POST)), S.REQUIRED_POST)
    return compare_with_store(
        posts, stores.current_posts(tables.read_posts(spark, data_dir)), S.names(S.RAW_POST), "submissions",
    ).unionByName(compare_with_store(
        winning_comments(chosen, work), stores.current_comments(tables.read_comments(spark, data_dir)), S.names(S.RAW_COMMENT), "comments"))


def rescue_replies(lines: DataFrame, forum: ForumStores, work: WorkDir) -> DataFrame:
    """Upsert the valid replies of lines whose post has no name, and report where each went.

    Of valid replies with the same id, the one from the newest line counts, then the one of the greatest thread. What can't be used
    goes to `quarantine` in the work folder, with a reason: unreadable lines, nameless posts, and replies that lack a reference.
    """
    named = F.col("post").getField("name").isNotNull()
    parsed = archive.parsed_lines(lines).withColumn("post", F.struct(*archive.clean_record(F.col("v"), S.RAW_POST)))
    batch = work.write(parsed.where(F.col("v").isNull() | ~named).drop("name").withColumn(
        "name", F.lit(None).cast("string")), "nameless")
    found = work.write(archive.replies(batch.where(F.col("v").isNotNull())).select(
        "retrieved_on", *archive.clean_record(F.col("v"), S.RAW_COMMENT)), "replies")

    unreadable = batch.where(F.col("v").isNull()).select(
        F.lit("lines").alias("table_name"), F.lit(None).cast("string").alias("id"), "retrieved_on", F.lit("unreadable").alias("reason"), "record")
    posts = batch.where(F.col("v").isNotNull()).select("post.id", "post.name", "retrieved_on", "record")
    nameless = stores.quarantine(posts, S.REQUIRED_POST, "submissions")
    broken = stores.quarantine(found, S.REQUIRED_COMMENT, "comments")
    work.write(unreadable.unionByName(nameless.unionByName(broken), allowMissingColumns=True), "quarantine")

    age = F.struct("retrieved_on", "link_id", F.struct(*S.names(S.RAW_COMMENT)))
    valid = work.write(stores.latest_per_key(
        stores.accepted(found, S.REQUIRED_COMMENT).withColumn("_age", age), order="_age").select(*S.names(S.RAW_COMMENT)), "valid")
    stored = forum.comments.read().select("id", F.lit(True).alias("_stored"))
    posts_now = forum.posts.read().select(F.col("name").alias("link_id"), F.lit(True).alias("_post")).distinct()
    yes = lambda c: F.coalesce(c, F.lit(False))
    report = work.write(valid.select("id", "link_id").join(stored, "id", "left").join(posts_now, "link_id", "left").select(
        "id", "link_id", yes("_stored").alias("replaced"), yes("_post").alias("post_stored")), "report")
    forum.comments.upsert(valid)
    return report


def nameless_thread_replies(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Save the valid replies of damaged archive lines whose post has lost its name.

    The stores under `store_root` are used if they exist; otherwise they start as the current rows of the fetch histories.
    """
    root = (store_root or new_work_dir(spark, "rescue")).rstrip("/")
    forum = ForumStores(spark, root).seed_from(tables.read_posts(spark, data_dir), tables.read_comments(spark, data_dir))
    work = WorkDir(spark, "run", f"{root}/_runs/{uuid.uuid4().hex[:12]}")
    return rescue_replies(tables.read_damaged_threads(spark, data_dir), forum, work)
