"""The model layer as functions of the fetch histories.

    history -> current stores -> base relations -> scored posts
                                                -> thread TF-IDF -> vocabulary

Each function returns a lazy DataFrame; composing them builds one logical
plan, so Catalyst prunes columns down to the Parquet scans and reuses the
shuffles of shared sub-plans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import DEFAULT_ORIGIN
from threadlens.functions.time import utc_month
from threadlens.operators import base, documents, scoring, stores, tfidf, vocabulary
from threadlens.sources import tables
from threadlens.sources.staging import WorkDir


@dataclass
class Forum:
    """The two fetch histories of a forum archive.

    `staged()` writes the current post and comment stores, and the
    intermediate tables that several branches read, once each to the shared
    work folder; models built from the staged forum read those tables instead
    of recomputing them in each branch of their plan.
    """

    post_history: DataFrame
    comment_history: DataFrame
    origin: str = DEFAULT_ORIGIN
    work: WorkDir | None = None
    _written: dict = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, origin: str = DEFAULT_ORIGIN) -> "Forum":
        return cls(tables.read_posts(spark, data_dir), tables.read_comments(spark, data_dir), origin)

    def staged(self, work: WorkDir | None = None) -> "Forum":
        """The same forum, writing its stores and intermediate tables (each
        once, when first used) to `work` or a fresh work folder."""
        spark = self.post_history.sparkSession
        return Forum(self.post_history, self.comment_history, self.origin,
                     work or WorkDir(spark, "forum"))

    # current stores -------------------------------------------------------
    def posts(self) -> DataFrame:
        return self.stage(stores.current_posts(self.post_history), "post_store")

    def comments(self) -> DataFrame:
        return self.stage(stores.current_comments(self.comment_history), "comment_store")

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table once when the forum is staged (later
        calls reuse it); pass `df` through otherwise."""
        if not self.work:
            return df
        if name not in self._written:
            self._written[name] = self.work.write(df, name)
        return self._written[name]

    def keep(self, name: str, table: DataFrame) -> None:
        """Read an intermediate table from where it is stored already."""
        self._written[name] = table

    # base relations -------------------------------------------------------
    def base_submissions(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return base.base_submissions(self.posts(), self.origin, keep)

    def base_comments(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return base.base_comments(self.comments(), self.origin, keep)

    # scoring --------------------------------------------------------------
    def scored_submissions(self, approx: bool = False) -> DataFrame:
        return scoring.scored_submissions(self.base_submissions(), approx=approx)

    # thread TF-IDF --------------------------------------------------------
    def text_posts(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return documents.text_posts(self.base_submissions(keep))

    def live_comments(self) -> DataFrame:
        """Surviving comments, from the comment store if it is written already."""
        store = self._written.get("comment_store")
        if store is None:
            store = stores.current_comments(self.comment_history)
        return documents.live_comments(base.base_comments(store, self.origin))

    def resolved_pieces(self, group: Sequence[str] = ()) -> DataFrame:
        """Thread pieces after cross-piece tag resolution, optionally with a
        corpus key (`subreddit`, or `month` of the post's creation).

        Written once when the forum is staged: single pieces and glued segments
        both read it."""
        group = tuple(group)
        posts = self.text_posts(keep=("subreddit", "created_utc")).select(
            "id", "title", "selftext",
            F.col("_subreddit").alias("subreddit"),
            utc_month("_created_utc").alias("month"),
        ).select("id", "title", "selftext", *group)
        pieces = documents.thread_pieces(posts, self.live_comments())
        owners = posts.select(F.col("id").alias("thread"), *group)
        tag = "_".join(group) or "all"
        return self.stage(documents.resolve_pieces(pieces, owners), f"pieces_{tag}")

    def terms(self, group: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
        """(term counts of corpus documents with the documents' lengths, corpus),
        both from one table that is written once when staged."""
        group = tuple(group)
        tag = "_".join(group) or "all"
        if f"terms_{tag}" in self._written:
            counted = self._written[f"terms_{tag}"]
        else:
            units = documents.document_units(self.resolved_pieces(group), group)
            counted = self.stage(tfidf.document_terms(units, "thread", group), f"terms_{tag}")
        return tfidf.terms_and_corpus(counted, "thread", group)

    def thread_tfidf(self, group: Sequence[str] = ()) -> DataFrame:
        group = tuple(group)
        terms, corpus = self.terms(group)
        rows = tfidf.tfidf_from_terms(terms, corpus, "thread", group_by=group)
        return rows.withColumnRenamed("thread", "submission_id")

    def vocabulary(self) -> DataFrame:
        return vocabulary.vocabulary(self.thread_tfidf(), self.scored_submissions())
