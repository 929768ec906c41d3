"""Engagement-weighted vocabulary and the rankings built on it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def round_half_up(c, places: int = 3):
    """Round half away from zero (Spark's `round`, not banker's `bround`)."""
    return F.round(c, places)


def vocabulary(tfidf_rows: DataFrame, scores: DataFrame, doc: str = "submission_id",
               group_by: Sequence[str] = ()) -> DataFrame:
    """Per (group..., word): docs_with_word and the average over the word's rows
    of tfidf * score_adjusted * docs_with_word, skipping NULL scores, rounded
    to 3 places.

    `scores` holds (id, score_adjusted); it is one row per post, joined by post
    id on the TF-IDF rows, then grouped by word with partial aggregation, so
    hot words are combined map-side.
    """
    g = list(group_by)
    s = scores.select(F.col("id").alias(doc), "score_adjusted")
    rows = tfidf_rows.join(s, doc, "left")
    weighted = F.col("tfidf") * F.col("score_adjusted") * F.col("docs_with_word")
    return rows.groupBy(*g, "word").agg(
        F.any_value("docs_with_word").alias("docs_with_word"),
        round_half_up(F.avg(weighted), 3).alias("word_score"),
    )


def top_words(vocab: DataFrame, k: int = 25) -> DataFrame:
    """The k best-scored words: rank, word, docs_with_word, word_score."""
    order = [F.col("word_score").desc(), F.col("word").asc()]
    return (
        vocab.where(F.col("word_score").isNotNull())
        .orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "word", "docs_with_word", "word_score")
    )


def top_posts(scored: DataFrame, k: int = 20) -> DataFrame:
    """The k most upvoted posts with their scores."""
    order = [F.col("upvotes").desc(), F.col("id").asc()]
    return (
        scored.where(F.col("upvotes").isNotNull())
        .select("id", "title", "upvotes", "num_comments", "score_adjusted")
        .orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "id", "title", "upvotes", "num_comments", "score_adjusted")
    )


def top_posts_by_topic(tfidf_rows: DataFrame, scored: DataFrame, words: Iterable[str],
                       k: int = 10) -> DataFrame:
    """For each topic word, the k posts with the highest tfidf * score_adjusted.

    The word list is a filter on the TF-IDF rows (pushed below the join); the
    per-word top-k is a window with a rank limit, which Spark evaluates with a
    per-partition group limit before the shuffle.
    """
    wanted = sorted({w.strip().lower() for w in words if w is not None})
    posts = scored.select(F.col("id").alias("submission_id"), "title", "upvotes", "score_adjusted")
    rows = (
        tfidf_rows.where(F.col("word").isin(wanted))
        .select("word", "submission_id", "tfidf")
        .join(posts, "submission_id", "left")
        .withColumn("interest", F.col("tfidf") * F.col("score_adjusted"))
    )
    w = Window.partitionBy("word").orderBy(
        F.col("interest").desc_nulls_last(), F.col("upvotes").desc_nulls_last(),
        F.col("submission_id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("word", "rank", "submission_id", "title", "interest", "upvotes")
    )


def keywords(tfidf_rows: DataFrame, k: int = 5, doc: str = "submission_id") -> DataFrame:
    """Each document's top k words by tfidf, ties by word."""
    w = Window.partitionBy(doc).orderBy(F.col("tfidf").desc(), F.col("word").asc())
    return (
        tfidf_rows.select(doc, "word", "tfidf")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(doc, "rank", "word", "tfidf")
    )
