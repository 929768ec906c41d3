"""Jobs over the raw archive and the keyed stores.

Every job takes a SparkSession and the folder holding the input tables, and
returns a DataFrame. Jobs that write (stores, quarantine, published tables)
write into a fresh folder under the shared checkpoint root and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas as S
from threadlens.functions.quantiles import sketched_rank
from threadlens.functions.time import date_range, date_window
from threadlens.operators import stores
from threadlens.plans.ingest import ForumStores, Selection, publish
from threadlens.session import new_work_dir
from threadlens.sources import archive, tables

# Default community and UTC date range of archive searches: the busiest community and the archive's first year.
DEFAULT_COMMUNITY = None
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-01-01"


def busiest_community(lines: DataFrame) -> str | None:
    """The community with the most archived threads (ties by name)."""
    top = (
        archive.parsed_lines(lines).where(F.col("subreddit").isNotNull())
        .groupBy("subreddit").count()
        .orderBy(F.col("count").desc(), F.col("subreddit"))
        .limit(1).collect()
    )
    return top[0]["subreddit"] if top else None


# --- sources ---------------------------------------------------------------

def scan_seed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed list as read, with each id's post fullname (t3_ + id)."""
    return tables.seed_fullnames(tables.read_seed_table(spark, data_dir))


def search_submissions(spark: SparkSession, data_dir: str, community: str | None = DEFAULT_COMMUNITY,
                       start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Fullnames of one community's archived posts created in [start, end) UTC,
    with the smallest created_utc seen for each."""
    lines = tables.read_archive(spark, data_dir)
    community = community or busiest_community(lines)
    lo, hi = date_window(start, end)
    return (
        archive.parsed_lines(lines)
        .where((F.col("subreddit") == F.lit(community)) & F.col("name").isNotNull()
               & (F.col("created_utc") >= lo) & (F.col("created_utc") < hi))
        .groupBy(F.col("name").alias("fullname"))
        .agg(F.min("created_utc").alias("created_utc"))
    )


def lookup_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archive lines whose post fullname is in the seed list (a semi-join)."""
    names = (
        tables.seed_fullnames(tables.read_seed_table(spark, data_dir))
        .select(F.col("fullname").alias("name")).distinct()
    )
    lines = archive.parsed_lines(tables.read_archive(spark, data_dir)).select("name", "record")
    return lines.join(names, "name", "left_semi")


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (post, reply) of the newest line of each thread, with its depth."""
    threads = archive.newest_per_post(archive.parsed_lines(tables.read_archive(spark, data_dir)))
    r = archive.replies(threads)
    return r.select(
        "post_name",
        F.try_variant_get("v", "$.id", "string").alias("id"),
        F.try_variant_get("v", "$.name", "string").alias("name"),
        F.try_variant_get("v", "$.parent_id", "string").alias("parent_id"),
        F.try_variant_get("v", "$.link_id", "string").alias("link_id"),
        "depth",
        F.try_variant_get("v", "$.body", "string").alias("body"),
    )


def clean_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 22-column raw post rows, one per distinct archive line."""
    return archive.post_rows(archive.parsed_lines(tables.read_archive(spark, data_dir)))


def clean_comment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 16-column raw comment rows of every reply of each thread's newest line."""
    threads = archive.newest_per_post(archive.parsed_lines(tables.read_archive(spark, data_dir)))
    return archive.comment_rows(archive.replies(threads))


# --- checks ----------------------------------------------------------------

def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fullnames held by more than one current post or comment row."""
    from threadlens.operators.checks import repeated_ids
    from threadlens.plans.models import Forum

    forum = Forum.read(spark, data_dir)
    return repeated_ids(forum.base_submissions(), "submissions").unionByName(
        repeated_ids(forum.base_comments(), "comments"))


def check_not_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required reference columns over all fetched rows."""
    from threadlens.operators.checks import null_counts

    posts = tables.read_posts(spark, data_dir)
    comments = tables.read_comments(spark, data_dir)
    return null_counts(posts, "submissions", ["name"]).unionByName(
        null_counts(comments, "comments", ["name", "link_id", "parent_id"]))


def check_comment_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current comments whose post is missing from the current post store."""
    from threadlens.operators.checks import orphans

    posts = tables.read_posts(spark, data_dir).where(F.col("name").isNotNull()).select("name")
    comments = stores.current_comments(tables.read_comments(spark, data_dir))
    return orphans(comments.select(F.col("name").alias("id"), F.col("link_id").alias("submission_id")),
                   posts.select(F.col("name").alias("id")))


# --- stores ----------------------------------------------------------------

def load_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the post store (latest valid fetch per id, 24 columns) and its
    quarantine, and return the store."""
    history = tables.read_posts(spark, data_dir)
    store = stores.KeyedStore(spark, new_work_dir(spark, "post-store"))
    stores.quarantine(history, S.REQUIRED_POST, "submissions").write.parquet(f"{store.root}/_quarantine")
    store.commit(stores.current_posts(history))
    return store.read()


def load_comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comment store (latest valid fetch per id, 18 columns) and its
    quarantine, and return the store."""
    history = tables.read_comments(spark, data_dir)
    store = stores.KeyedStore(spark, new_work_dir(spark, "comment-store"))
    stores.quarantine(history, S.REQUIRED_COMMENT, "comments").write.parquet(f"{store.root}/_quarantine")
    store.commit(stores.current_comments(history))
    return store.read()


def upsert_by_key(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Apply the post fetches at or after `cutoff` to a store of the earlier ones.

    The default cutoff is the sketched median fetch time. The merged store is written to
    a new version and then made current; the version being read is never
    overwritten.
    """
    history = tables.read_posts(spark, data_dir).where(F.col("name").isNotNull())
    if cutoff is None:
        cutoff = sketched_rank(history, "retrieved_on", {"m": 0.5}).first()["m"]
    store = stores.KeyedStore(spark, new_work_dir(spark, "upsert"))
    store.commit(stores.latest_per_key(history.where(F.col("retrieved_on") < cutoff)))
    batch = stores.latest_per_key(history.where(F.col("retrieved_on") >= cutoff))
    store.upsert(batch)
    return store.read()


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched row breaking a store constraint, with its reason."""
    return stores.violations(tables.read_posts(spark, data_dir), S.REQUIRED_POST, "submissions") \
        .unionByName(stores.violations(tables.read_comments(spark, data_dir),
                                       S.REQUIRED_COMMENT, "comments"))


def publish_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace both published tables with full copies of the current stores;
    return the published comment table."""
    work = new_work_dir(spark, "publish")
    st = ForumStores(spark, f"{work}/stores").seed_from(
        tables.read_posts(spark, data_dir), tables.read_comments(spark, data_dir))
    publish(st.posts.read(), f"{work}/published/submissions")
    return publish(st.comments.read(), f"{work}/published/comments")


def _ingest(spark: SparkSession, data_dir: str, selection: Selection) -> ForumStores:
    st = ForumStores(spark, new_work_dir(spark, "ingest") + "/stores").seed_from(
        tables.read_posts(spark, data_dir), tables.read_comments(spark, data_dir))
    st.ingest(tables.read_archive(spark, data_dir), selection)
    return st


def ingest_seed_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the seed list's threads from the archive; return the post store."""
    seeds = tables.read_seed_table(spark, data_dir)
    return _ingest(spark, data_dir, Selection(seeds=seeds)).posts.read()


def ingest_community_range(spark: SparkSession, data_dir: str,
                           community: str | None = DEFAULT_COMMUNITY,
                           start: str | None = None, end: str | None = None) -> DataFrame:
    """Upsert one community's threads created in [start, end) UTC; return the post store.

    Without `end` the range ends today, and without `start` it begins 365 days before its end.
    """
    community = community or busiest_community(tables.read_archive(spark, data_dir))
    start, end = (str(d) for d in date_range(start, end))
    return _ingest(spark, data_dir, Selection(community=community, start=start, end=end)).posts.read()


def refresh_and_publish(spark: SparkSession, data_dir: str, refresh: bool = True,
                        community: str | None = None, start: str | None = None,
                        end: str | None = None, seed_path: str | None = None) -> DataFrame:
    """Optionally refresh the stores from the archive (seed list, or community and
    range), then publish both; return the published post table."""
    work = new_work_dir(spark, "refresh")
    st = ForumStores(spark, f"{work}/stores").seed_from(
        tables.read_posts(spark, data_dir), tables.read_comments(spark, data_dir))
    if refresh:
        if community is not None:
            sel = Selection(community=community, start=start, end=end)
        else:
            seeds = (tables.read_seed_list(spark, seed_path) if seed_path
                     else tables.read_seed_table(spark, data_dir))
            sel = Selection(seeds=seeds)
        st.ingest(tables.read_archive(spark, data_dir), sel)
    publish(st.comments.read(), f"{work}/published/comments")
    return publish(st.posts.read(), f"{work}/published/submissions")
