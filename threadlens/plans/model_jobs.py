"""Jobs of the model layer: base relations, scores, thread TF-IDF,
vocabulary, their variants per community and month, and the rankings.

Each job takes a SparkSession and the folder holding the input tables.
Models the definitions call tables are written to a fresh folder under the
shared checkpoint root and read back; the current stores are written once per
job, so later branches read files instead of re-aggregating the histories.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.quantiles import nearest_rank, sketched_rank
from threadlens.functions.text import DEFAULT_ORIGIN
from threadlens.operators import checks, documents, scoring, tfidf, vocabulary
from threadlens.plans.models import Forum
from threadlens.sources import tables

# Topic words looked up by `top_posts_by_topic` when none are given.
DEFAULT_TOPICS = ("spark", "kafka", "airflow", "dbt", "duckdb", "python", "iceberg")


def _forum(spark: SparkSession, data_dir: str) -> Forum:
    return Forum.read(spark, data_dir).staged()


# --- base relations ----------------------------------------------------------

def base_submissions(spark: SparkSession, data_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """The 20-column base post relation over the current post store; links begin with `origin`."""
    return Forum.read(spark, data_dir, origin).base_submissions()


def base_comments(spark: SparkSession, data_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """The 14-column base comment relation over the current comment store; links begin with `origin`."""
    return Forum.read(spark, data_dir, origin).base_comments()


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of the five model tests (empty when all pass)."""
    f = Forum.read(spark, data_dir)
    return checks.data_tests(f.base_submissions(), f.base_comments())


# --- scores ------------------------------------------------------------------

def scored_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current post with its 0-1 engagement score, stored as a table."""
    f = _forum(spark, data_dir)
    return f.stage(f.scored_submissions(), "scored_submissions")


def distinct_median_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two caps: nearest-rank medians of the distinct upvotes and comment counts."""
    base = Forum.read(spark, data_dir).base_submissions()
    up = nearest_rank(base, "upvotes", {"upvotes_q50": 0.5}, distinct=True)
    nc = nearest_rank(base, "num_comments", {"n_comments_q50": 0.5}, distinct=True)
    return up.crossJoin(nc).select(F.col("upvotes_q50").cast("int"), F.col("n_comments_q50").cast("int"))


def approx_distinct_median_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two caps from a quantile sketch over the distinct values (rank error
    at most 0.01% of n, within the 1% allowed)."""
    base = Forum.read(spark, data_dir).base_submissions()
    up = sketched_rank(base, "upvotes", {"upvotes_q50": 0.5}, distinct=True)
    nc = sketched_rank(base, "num_comments", {"n_comments_q50": 0.5}, distinct=True)
    return up.crossJoin(nc).select(F.col("upvotes_q50").cast("int"), F.col("n_comments_q50").cast("int"))


def _comment_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, ups) of the current comment store, keyed by the store's bare id."""
    return Forum.read(spark, data_dir).comments().select("id", "ups")


def robust_scale_comment_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment up votes centred on the median and divided by the IQR (1 when 0)."""
    votes = _comment_votes(spark, data_dir)
    q = nearest_rank(votes, "ups", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    width = (F.col("q75") - F.col("q25")).cast("double")
    scale = F.when(width == 0, F.lit(1.0)).otherwise(width)
    return votes.crossJoin(F.broadcast(q)).select(
        "id", "ups", ((F.col("ups") - F.col("q50")) / scale).alias("ups_rescaled"))


def minmax_scale_comment_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment up votes scaled into [0, 1] (0 when all are equal)."""
    votes = _comment_votes(spark, data_dir)
    ext = votes.agg(F.min("ups").alias("lo"), F.max("ups").alias("hi"))
    return votes.crossJoin(F.broadcast(ext)).select(
        "id", "ups", scoring.minmax_scale(F.col("ups").cast("double"), F.col("lo"), F.col("hi"))
        .alias("ups_minmax"))


def approx_scored_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with sketch-estimated caps and quartiles (same formulas)."""
    f = _forum(spark, data_dir)
    return f.scored_submissions(approx=True).select(
        "id", "upvotes", "num_comments", "upvotes_capped", "n_comments_capped", "score_adjusted")


def _median_created(base: DataFrame) -> int:
    """Default cutoff: the median creation time, from a quantile sketch (a
    timestamp column has about as many distinct values as rows)."""
    row = sketched_rank(base.withColumn("_t", F.unix_seconds("created_at_utc")), "_t",
                        {"m": 0.5}).first()
    return int(row["m"])


def fit_engagement_scaler(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Scaler parameters fitted on posts created before `cutoff` (default: the
    sketched median creation time), stored as a table."""
    f = _forum(spark, data_dir)
    base = f.base_submissions()
    cutoff = _median_created(base) if cutoff is None else cutoff
    train = base.where(F.unix_seconds("created_at_utc") < cutoff)
    return f.stage(scoring.scaler_table(scoring.fit_scaler(train)), f"scaler_{cutoff}")


def score_new_posts(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Posts created at or after `cutoff`, scored with the scaler fitted before it."""
    f = _forum(spark, data_dir)
    base = f.base_submissions()
    cutoff = _median_created(base) if cutoff is None else cutoff
    train = base.where(F.unix_seconds("created_at_utc") < cutoff)
    table = f.stage(scoring.scaler_table(scoring.fit_scaler(train)), f"scaler_{cutoff}")
    new = base.where(F.unix_seconds("created_at_utc") >= cutoff)
    return scoring.score_with(new, table).select("id", "upvotes", "num_comments", "score_adjusted")


def _scored_by_community(f: Forum) -> DataFrame:
    base = f.base_submissions(keep=("subreddit",)).withColumnRenamed("_subreddit", "subreddit")
    return scoring.scored_submissions(base, group_by=["subreddit"])


def scored_submissions_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores fitted within each community separately."""
    f = _forum(spark, data_dir)
    return _scored_by_community(f).select(
        "subreddit", "id", "upvotes_capped", "n_comments_capped", "score_adjusted")


# --- thread TF-IDF and vocabulary --------------------------------------------

def thread_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every word of every qualifying thread, stored as a table."""
    f = _forum(spark, data_dir)
    return f.stage(f.thread_tfidf(), "thread_tfidf")


def _vocabulary(f: Forum) -> DataFrame:
    rows = f.stage(f.thread_tfidf(), "thread_tfidf")
    scored = f.stage(f.scored_submissions(), "scored_submissions")
    return f.stage(vocabulary.vocabulary(rows, scored), "vocabulary")


def vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement-weighted score of every thread word, stored as a table."""
    return _vocabulary(_forum(spark, data_dir))


def community_topics(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k best-scored words of the vocabulary."""
    return vocabulary.top_words(_vocabulary(_forum(spark, data_dir)), k)


def top_submissions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most upvoted current posts with their scores."""
    f = _forum(spark, data_dir)
    return vocabulary.top_posts(f.scored_submissions(), k)


def top_posts_by_topic(spark: SparkSession, data_dir: str, words: Iterable[str] = DEFAULT_TOPICS,
                       k: int = 10) -> DataFrame:
    """For each topic word, the k posts with the highest tfidf * score."""
    f = _forum(spark, data_dir)
    rows = f.stage(f.thread_tfidf(), "thread_tfidf")
    scored = f.stage(f.scored_submissions(), "scored_submissions")
    return vocabulary.top_posts_by_topic(rows, scored, words, k)


def thread_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each qualifying thread's top k words by TF-IDF."""
    f = _forum(spark, data_dir)
    return vocabulary.keywords(f.stage(f.thread_tfidf(), "thread_tfidf"), k)


def similar_threads_above(spark: SparkSession, data_dir: str, t: float = 0.2) -> DataFrame:
    """Pairs of qualifying threads whose TF-IDF vectors have cosine >= t (exact)."""
    from threadlens.operators.cosine import cosine_pairs

    f = _forum(spark, data_dir)
    rows = f.stage(f.thread_tfidf(), "thread_tfidf")
    return cosine_pairs(rows, "submission_id", "word", "tfidf", t)


def thread_tfidf_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread TF-IDF with one corpus per community."""
    f = _forum(spark, data_dir)
    return f.stage(f.thread_tfidf(group=("subreddit",)), "thread_tfidf_by_community")


def vocabulary_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's words scored with its own TF-IDF and post scores."""
    f = _forum(spark, data_dir)
    rows = f.stage(f.thread_tfidf(group=("subreddit",)), "thread_tfidf_by_community")
    scored = _scored_by_community(f).select("id", "score_adjusted")
    return vocabulary.vocabulary(rows, scored, group_by=["subreddit"])


def _monthly(f: Forum) -> DataFrame:
    return f.stage(f.thread_tfidf(group=("month",)), "thread_tfidf_by_month")


def vocabulary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement-weighted word scores with one corpus per month of thread creation."""
    f = _forum(spark, data_dir)
    scored = f.stage(f.scored_submissions(), "scored_submissions")
    return vocabulary.vocabulary(_monthly(f), scored, group_by=["month"]).select(
        "month", "word", "docs_with_word", "word_score")


def trending_words(spark: SparkSession, data_dir: str, k: int = 20, m: int = 5) -> DataFrame:
    """Per month, the k words whose share of threads rose most since the
    previous calendar month (words in at least m threads)."""
    f = _forum(spark, data_dir)
    _, corpus = f.terms(group=("month",))
    n_docs = corpus.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    words = _monthly(f).select("month", "word", "docs_with_word").distinct()
    share = words.join(n_docs, "month").select(
        "month", "word", "docs_with_word", (F.col("docs_with_word") / F.col("n")).alias("share"))
    prev = share.select(F.add_months("month", 1).alias("month"), "word",
                        F.col("share").alias("previous_share"))
    months_with_prev = n_docs.select(F.add_months("month", 1).alias("month"))
    rows = (
        share.where(F.col("docs_with_word") >= m)
        .join(months_with_prev, "month", "left_semi")
        .join(prev, ["month", "word"], "left")
        .withColumn("previous_share", F.coalesce("previous_share", F.lit(0.0)))
        .withColumn("rise", F.col("share") - F.col("previous_share"))
    )
    w = Window.partitionBy("month").orderBy(F.col("rise").desc(), F.col("word"))
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        .select("month", "rank", "word", "share", "previous_share", "rise")
    )


# --- the steps of the thread pipeline ------------------------------------------

def filter_text_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current text posts whose body is present and free of post markers."""
    return Forum.read(spark, data_dir).text_posts().select("id", "title", "selftext")


def filter_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current comments whose body is present and free of comment markers."""
    return Forum.read(spark, data_dir).live_comments().select(
        "id", "submission_id", "created_at_utc", "body")


def merge_thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread, its surviving comment bodies joined in creation order."""
    return documents.merged_comments(Forum.read(spark, data_dir).live_comments())


def build_thread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document string per qualifying thread."""
    f = Forum.read(spark, data_dir).staged()
    return documents.thread_documents(f.text_posts(), documents.merged_comments(f.live_comments()))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each thread document's tokens in order, their count and the corpus size."""
    from threadlens.functions.text import tokenize

    f = Forum.read(spark, data_dir).staged()
    docs = f.stage(documents.thread_documents(
        f.text_posts(), documents.merged_comments(f.live_comments())), "thread_documents")
    n = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return docs.select("submission_id", tokenize("document").alias("words")).select(
        "submission_id", "words", F.size("words").alias("n_words")
    ).crossJoin(F.broadcast(n))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's share of its document's tokens, stop words included, for
    documents of more than 30 tokens."""
    terms, _ = _forum(spark, data_dir).terms()
    return terms.where(F.col("words_in_doc") > tfidf.MIN_TOKENS).select(
        F.col("thread").alias("submission_id"), "word", "occurrences", "words_in_doc",
        (F.col("occurrences") / F.col("words_in_doc")).alias("tf"))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the kept documents containing it and its idf (stop words included)."""
    terms, corpus = _forum(spark, data_dir).terms()
    n_docs = corpus.agg(F.count(F.lit(1)).alias("_n"))
    return (
        terms.where(F.col("words_in_doc") > tfidf.MIN_TOKENS).groupBy("word").agg(F.count(F.lit(1)).alias("docs_with_word"))
        .crossJoin(F.broadcast(n_docs))
        .select("word", "docs_with_word", F.log(F.col("_n") / F.col("docs_with_word")).alias("idf"))
    )


def tfidf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TF-IDF definition applied to the shared documents table."""
    from threadlens.sources.staging import WorkDir

    return tfidf.tfidf(tables.spread(tables.read_documents(spark, data_dir)), "doc_id", "text",
                       work=WorkDir(spark, "tfidf-documents"))


def tfidf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TF-IDF definition applied to raw web pages (tags really matter)."""
    from threadlens.sources.staging import WorkDir

    return tfidf.tfidf(tables.spread(tables.read_pages(spark, data_dir)), "page_id", "html",
                       work=WorkDir(spark, "tfidf-pages"))


# --- wide tables and the whole build -------------------------------------------

def thread_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per current post: score, comment counts, reply depth and
    top keywords; stored as a table."""
    from threadlens.operators import activity, trees

    f = _forum(spark, data_dir)
    scored = f.stage(f.scored_submissions(), "scored_submissions")
    posts = f.posts().select(F.col("name").alias("id"), "subreddit")
    counts = activity.thread_comment_counts(f.posts(), f.comments()).select("id", "stored", "live")
    depth = trees.depth_stats(trees.ancestry(f.comments(), f.work)).select(
        F.col("root").alias("id"), "max_depth")
    kw = (
        vocabulary.keywords(f.stage(f.thread_tfidf(), "thread_tfidf"), 5)
        .groupBy(F.col("submission_id").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("_k"))
        .select("id", F.transform("_k", lambda x: x["word"]).alias("keywords"))
    )
    out = (
        scored.select("id", "title", "upvotes", "score_adjusted")
        .join(posts, "id", "left").join(counts, "id", "left").join(depth, "id", "left")
        .join(kw, "id", "left")
        .select("id", "subreddit", "title", "upvotes", "score_adjusted",
                F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
                F.coalesce("live", F.lit(0)).cast("long").alias("live"),
                "max_depth",
                F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))
    )
    return f.stage(out, "thread_summary")


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model layer in dependency order and report each node.

    Base relations are views over the stores; the five data tests run after
    them and are reported, never fatal; scored posts, thread TF-IDF and the
    vocabulary are stored as tables with descriptions.
    """
    from threadlens.plans.build import build_all

    return build_all(spark, data_dir)
