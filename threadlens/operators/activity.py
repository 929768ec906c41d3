"""Activity metrics over the current stores and the fetch histories.

All are grouped aggregations (partial aggregation before each shuffle, so a
megathread or a bot account is combined map-side) or joins of per-key
aggregates; none collects a group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.quantiles import nearest_rank
from threadlens.functions.text import BOT_MARKER, GONE_MARKERS, has_marker
from threadlens.functions.time import utc_date, utc_month

DELETED_AUTHOR = "[deleted]"


def _real_author(c: str = "author"):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(DELETED_AUTHOR))


def community_daily_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (subreddit, UTC day): posts, comments and distinct real authors."""
    p = posts.select("subreddit", utc_date("created_utc").alias("day"), "author",
                     F.lit(1).alias("is_post"))
    c = comments.select("subreddit", utc_date("created_utc").alias("day"), "author",
                        F.lit(0).alias("is_post"))
    both = p.unionByName(c)
    return both.groupBy("subreddit", "day").agg(
        F.sum("is_post").cast("long").alias("posts"),
        F.sum(1 - F.col("is_post")).cast("long").alias("comments"),
        F.count_distinct(F.when(_real_author(), F.col("author"))).alias("authors"),
    )


def thread_comment_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per current post: reported, stored and live comment counts and the gap."""
    live = F.col("body").isNotNull() & ~has_marker("body", GONE_MARKERS)
    counts = comments.groupBy(F.col("link_id").alias("name")).agg(
        F.count(F.lit(1)).alias("stored"),
        F.sum(F.when(live, 1).otherwise(0)).cast("long").alias("live"),
    )
    return (
        posts.select("name", "num_comments").join(counts, "name", "left")
        .select(
            F.col("name").alias("id"),
            F.col("num_comments").cast("int").alias("reported"),
            F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
            F.coalesce("live", F.lit(0)).cast("long").alias("live"),
            (F.col("num_comments") - F.coalesce("stored", F.lit(0))).cast("long").alias("gap"),
        )
    )


def author_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per real author: posts, comments, votes received, communities, first and last seen."""
    p = posts.where(_real_author()).select(
        "author", "subreddit", "created_utc", F.lit(1).alias("is_post"), "ups")
    c = comments.where(_real_author()).select(
        "author", "subreddit", "created_utc", F.lit(0).alias("is_post"), "ups")
    both = p.unionByName(c)
    return both.groupBy("author").agg(
        F.sum("is_post").cast("long").alias("posts"),
        F.sum(1 - F.col("is_post")).cast("long").alias("comments"),
        F.coalesce(F.sum(F.when(F.col("is_post") == 1, F.col("ups"))), F.lit(0)).cast("long")
        .alias("post_ups"),
        F.coalesce(F.sum(F.when(F.col("is_post") == 0, F.col("ups"))), F.lit(0)).cast("long")
        .alias("comment_ups"),
        F.count_distinct("subreddit").alias("communities"),
        F.min("created_utc").alias("first_seen"),
        F.max("created_utc").alias("last_seen"),
    )


def removal_by_community_month(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (subreddit, creation month): counts of posts and comments and how many are gone."""
    p = posts.select("subreddit", utc_month("created_utc").alias("month"),
                     F.lit(1).alias("is_post"),
                     F.coalesce(has_marker("selftext", GONE_MARKERS), F.lit(False)).alias("gone"))
    c = comments.select("subreddit", utc_month("created_utc").alias("month"),
                        F.lit(0).alias("is_post"),
                        F.coalesce(has_marker("body", GONE_MARKERS), F.lit(False)).alias("gone"))
    g = p.unionByName(c).groupBy("subreddit", "month").agg(
        F.sum("is_post").cast("long").alias("posts"),
        F.sum(F.when((F.col("is_post") == 1) & F.col("gone"), 1).otherwise(0)).cast("long")
        .alias("posts_gone"),
        F.sum(1 - F.col("is_post")).cast("long").alias("comments"),
        F.sum(F.when((F.col("is_post") == 0) & F.col("gone"), 1).otherwise(0)).cast("long")
        .alias("comments_gone"),
    )
    return g.withColumn(
        "gone_share",
        (F.col("posts_gone") + F.col("comments_gone")) / (F.col("posts") + F.col("comments")),
    )


def text_taken_down(history: DataFrame, kind: str, text: str) -> DataFrame:
    """(kind, id, last_live, first_gone) for ids whose text went from live to gone.

    Windows partitioned by id only: an id has a handful of fetches.
    """
    fetches = history.where(F.col("id").isNotNull()).select(
        "id", "retrieved_on",
        F.when(F.col(text).isNull(), F.lit(None))
        .otherwise(has_marker(text, GONE_MARKERS)).alias("gone"),
    ).distinct()
    by_id = Window.partitionBy("id")
    live = F.col("gone") == F.lit(False)
    gone = F.col("gone") == F.lit(True)
    w = fetches.withColumn("_first_live", F.min(F.when(live, F.col("retrieved_on"))).over(by_id))
    w = w.withColumn("first_gone", F.min(
        F.when(gone & (F.col("retrieved_on") > F.col("_first_live")), F.col("retrieved_on"))).over(by_id))
    w = w.withColumn("last_live", F.max(
        F.when(live & (F.col("retrieved_on") < F.col("first_gone")), F.col("retrieved_on"))).over(by_id))
    return (
        w.where(F.col("first_gone").isNotNull())
        .select(F.lit(kind).alias("kind"), "id", "last_live", "first_gone").distinct()
    )


def first_response_latency(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community: answered and unanswered posts, nearest-rank median and
    90th percentile of seconds from post to first comment."""
    first = comments.groupBy(F.col("link_id").alias("name")).agg(
        F.min("created_utc").alias("first_comment"))
    p = posts.select("name", "subreddit", "created_utc").join(first, "name", "left").withColumn(
        "latency", F.col("first_comment") - F.col("created_utc"))
    counts = p.groupBy("subreddit").agg(
        F.count("latency").alias("answered"),
        F.sum(F.when(F.col("latency").isNull(), 1).otherwise(0)).cast("long").alias("unanswered"),
    )
    q = nearest_rank(p, "latency", {"median_latency": 0.5, "p90_latency": 0.9}, ["subreddit"])
    return counts.join(q, "subreddit", "left").where(F.col("answered") > 0).select(
        "subreddit", "answered", "unanswered",
        F.col("median_latency").cast("long"), F.col("p90_latency").cast("long"))


def flair_engagement(scored: DataFrame) -> DataFrame:
    """Per trimmed link flair ('(none)' when missing): posts, scored posts,
    mean score and nearest-rank median upvotes."""
    trimmed = F.regexp_replace("link_flair_text", r"^\s+|\s+$", "")
    flair = F.when(trimmed.isNull() | (trimmed == ""), F.lit("(none)")).otherwise(trimmed)
    s = scored.select(flair.alias("flair"), "score_adjusted", "upvotes")
    g = s.groupBy("flair").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("score_adjusted").alias("scored"),
        F.avg("score_adjusted").alias("mean_score"),
    )
    med = nearest_rank(s, "upvotes", {"median_upvotes": 0.5}, ["flair"])
    return g.join(med, "flair", "left").select(
        "flair", "posts", "scored", "mean_score", F.col("median_upvotes").cast("int"))


def submitter_participation(comments: DataFrame) -> DataFrame:
    """Per community: comments, by the post's author, by moderators, bot
    notices, threads, and threads where the post's author answered."""
    return comments.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(F.when(F.col("is_submitter"), 1).otherwise(0)).cast("long").alias("by_submitter"),
        F.sum(F.when(F.col("distinguished") == "moderator", 1).otherwise(0)).cast("long")
        .alias("by_moderator"),
        F.sum(F.when(F.lower("body").contains(BOT_MARKER), 1).otherwise(0)).cast("long")
        .alias("bot_notices"),
        F.count_distinct("link_id").alias("threads"),
        F.count_distinct(F.when(F.col("is_submitter"), F.col("link_id"))).alias("threads_with_submitter"),
    )


def distinct_authors_estimate(posts: DataFrame, comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (subreddit, month): HyperLogLog++ estimate of distinct real authors.

    With rsd 1% the 5% error bound sits five standard errors out; small
    counts are estimated exactly by the sketch's sparse mode.
    """
    p = posts.where(_real_author()).select("subreddit", utc_month("created_utc").alias("month"), "author")
    c = comments.where(_real_author()).select("subreddit", utc_month("created_utc").alias("month"), "author")
    return p.unionByName(c).groupBy("subreddit", "month").agg(
        F.approx_count_distinct("author", rsd).cast("long").alias("authors_estimate"))


def author_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How many of each month's newcomers to a community are active there again, by calendar months since.

    A newcomer's cohort is the first UTC month in which they posted or commented in the community.
    """
    acts = posts.select("subreddit", "author", "created_utc").unionByName(comments.select("subreddit", "author", "created_utc"))
    months = acts.where(_real_author()).select("subreddit", "author", utc_month("created_utc").alias("month")).distinct()
    since = months.withColumn("cohort", F.min("month").over(Window.partitionBy("subreddit", "author")))
    later = F.months_between("month", "cohort").cast("int")
    active = since.groupBy("subreddit", "cohort", later.alias("months_later")).agg(F.count("*").alias("active"))
    size = F.first("active").over(Window.partitionBy("subreddit", "cohort").orderBy("months_later"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active") / F.col("cohort_size"))


def linked_sites(text: Column) -> Column:
    """The distinct sites that a text links to: lower-case hosts without a leading `www.`; NULL text has none."""
    hosts = F.regexp_extract_all(text, F.lit("(?i)https?://(?=([a-z0-9.-]*))"), 1)
    site = lambda host: F.regexp_replace(F.regexp_replace(F.lower(host), r"\.+$", ""), r"^www\.", "")
    return F.array_distinct(F.filter(F.transform(F.coalesce(hosts, F.array().cast("array<string>")), site), lambda s: s.contains(".")))


def cited_sites(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community and site: posts and comments that link to it, their distinct authors and the first time.

    Links count in the target of link posts, in post texts and in comments, once per post or comment.
    """
    target = F.when(~F.col("is_self"), F.col("url"))
    sites = F.array_union(linked_sites(target), linked_sites(F.col("selftext")))
    said = lambda df, found, kind: df.select("subreddit", "author", "created_utc", F.explode(found).alias("site"), F.lit(kind).alias("kind"))
    links = said(posts, sites, "post").unionByName(said(comments, linked_sites(F.col("body")), "comment"))
    return links.groupBy("subreddit", "site").agg(
        F.count_if(F.col("kind") == "post").alias("posts"), F.count_if(F.col("kind") == "comment").alias("comments"),
        F.count_distinct(F.when(_real_author(), F.col("author"))).alias("authors"), F.min("created_utc").alias("first_cited"))
