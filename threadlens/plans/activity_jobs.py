"""Jobs describing forum activity: volume, authors, reply trees, moderation,
response times, categories, near copies and frequent words.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import GONE_MARKERS, STOP_WORDS, free_of, tokenize
from threadlens.operators import activity, histories, influence, phrases, similarity, stores, transcripts, trees
from threadlens.plans.models import Forum
from threadlens.sources import tables
from threadlens.sources.staging import WorkDir

#: Post columns that change with time on their own and are no part of what a post says.
POST_COUNTERS = ("score", "ups", "upvote_ratio", "num_comments", "num_crossposts", "subreddit_subscribers")


def community_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, comments and distinct authors per community and UTC day."""
    f = Forum.read(spark, data_dir)
    return activity.community_daily_activity(f.posts(), f.comments())


def thread_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported versus stored and live comment counts of every current post."""
    f = Forum.read(spark, data_dir)
    return activity.thread_comment_counts(f.posts(), f.comments())


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts, comments, votes received and communities."""
    f = Forum.read(spark, data_dir)
    return activity.author_activity(f.posts(), f.comments())


def comment_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, top-level ancestor and root of every current comment."""
    f = Forum.read(spark, data_dir).staged()
    return trees.ancestry(f.comments(), f.work)


def thread_depth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and breadth of each thread's reply tree."""
    f = Forum.read(spark, data_dir).staged()
    return trees.depth_stats(trees.ancestry(f.comments(), f.work))


def thread_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comments of every thread in reading order, each reply below what it answers."""
    work = WorkDir(spark, "transcripts")
    current = stores.current_comments(tables.read_comments(spark, data_dir))
    columns = ("id", "name", "link_id", "parent_id", "created_utc", "author", "body")
    return transcripts.transcripts(work.write(current.select(*columns), "comments"), work)


def removal_by_community_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deleted or removed posts and comments per community and month."""
    f = Forum.read(spark, data_dir)
    return activity.removal_by_community_month(f.posts(), f.comments())


def moderation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and comments whose text was live in one fetch and gone in a later one."""
    posts = tables.read_posts(spark, data_dir)
    comments = tables.read_comments(spark, data_dir)
    return activity.text_taken_down(posts, "post", "selftext").unionByName(
        activity.text_taken_down(comments, "comment", "body"))


def first_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile time from post to first comment, per community."""
    f = Forum.read(spark, data_dir)
    return activity.first_response_latency(f.posts(), f.comments())


def flair_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per post category (link flair)."""
    f = Forum.read(spark, data_dir).staged()
    return activity.flair_engagement(f.scored_submissions())


def submitter_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often post authors, moderators and bots comment, per community."""
    return activity.submitter_participation(Forum.read(spark, data_dir).comments())


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per community and month (HyperLogLog++)."""
    return activity.distinct_authors_estimate(
        tables.read_posts(spark, data_dir), tables.read_comments(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent non-stop words of live comment text.

    Counts are exact: a grouped count with partial aggregation already
    combines hot words map-side, so no sketch is needed to bound memory, and
    an exact count meets any error bound.
    """
    comments = Forum.read(spark, data_dir).comments()
    words = (
        comments.where(free_of("body", GONE_MARKERS))
        .select(F.explode(tokenize("body")).alias("word"))
        .where(~F.col("word").isin(list(STOP_WORDS)))
    )
    return (
        words.groupBy("word").agg(F.count(F.lit(1)).alias("count_estimate"))
        .orderBy(F.col("count_estimate").desc(), F.col("word")).limit(k)
    )


def _post_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = Forum.read(spark, data_dir).posts()
    return WorkDir(spark, "word-sets").write(similarity.word_sets(posts, "id", "selftext"), "word_sets")


def near_duplicate_posts(spark: SparkSession, data_dir: str, t: float = 0.8) -> DataFrame:
    """Pairs of current posts whose body word sets have Jaccard >= t (exact)."""
    return similarity.exact_near_duplicates(_post_sets(spark, data_dir), "id", t)


def approx_near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy post pairs found by MinHash banding."""
    return similarity.minhash_near_duplicates(_post_sets(spark, data_dir), "id")


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by influence in the network of replies."""
    f = Forum.read(spark, data_dir)
    return influence.author_influence(influence.reply_counts(f.posts(), f.comments()), WorkDir(spark, "influence"))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many newcomers of each month stay active in a community."""
    f = Forum.read(spark, data_dir)
    return activity.author_retention(f.posts(), f.comments())


def cited_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web sites that each community refers to."""
    f = Forum.read(spark, data_dir)
    return activity.cited_sites(f.posts(), f.comments())


def key_phrases(spark: SparkSession, data_dir: str, least_threads: int = 5) -> DataFrame:
    """Two-word terms of live post texts, titles and comments."""
    f = Forum.read(spark, data_dir)
    posts, comments = f.text_posts(), f.live_comments()
    texts = posts.select(F.col("id").alias("thread"), F.explode(F.array("title", "selftext")).alias("text")).unionByName(
        comments.select(F.col("submission_id").alias("thread"), F.col("body").alias("text")))
    return phrases.key_phrases(texts, WorkDir(spark, "phrases"), least_threads)


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wording, author and flair that a post ever had, with the time it was valid; stored as a table."""
    posts = tables.read_posts(spark, data_dir)
    content = [c for c in posts.columns if c not in (*POST_COUNTERS, "retrieved_on")]
    return WorkDir(spark, "history").write(histories.content_versions(posts, content), "post_history")


def scrub_deleted_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite both fetch histories without what was deleted since; return that of the comments."""
    work = WorkDir(spark, "scrubbed")
    work.write(histories.scrub(tables.read_posts(spark, data_dir), "selftext"), "submissions.parquet")
    return work.write(histories.scrub(tables.read_comments(spark, data_dir), "body"), "comments.parquet")
